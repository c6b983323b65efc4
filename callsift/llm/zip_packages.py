"""Reading ZIP packages by range: the central directory first, then only the bytes that are needed.

Works on any seekable file, also larger than 4 GB (ZIP64), and never extracts a
member: a stored member's bytes lie in the package as they are.
"""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

_END, _END64_PLACE, _END64, _ENTRY, _LOCAL = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06", b"PK\x01\x02", b"PK\x03\x04"
#: The end record is 22 bytes, with a comment of up to 65535 bytes behind it.
_LONGEST_END = 22 + 65535


class Member(NamedTuple):
    name: str
    stored: bool
    size: int  # bytes in the package
    header: int  # offset of its local header


def read_range(file: BinaryIO, start: int, size: int) -> bytes:
    """Exactly ``size`` bytes from ``start``."""
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"the package ends within the {size} bytes from {start}")
    return bytes(data)


def directory(file: BinaryIO, size: int) -> dict[str, Member]:
    """Members of a package of ``size`` bytes, by name."""
    tail_at = max(0, size - _LONGEST_END - 20)
    tail = read_range(file, tail_at, size - tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == _END64_PLACE:
        (place,) = struct.unpack_from("<Q", tail, end - 12)
        record = read_range(file, place, 56)
        if record[:4] != _END64:
            raise ValueError("the ZIP64 end record isn't where its locator says")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    entries, at, out = read_range(file, start, length), 0, {}
    for _ in range(count):
        if entries[at : at + 4] != _ENTRY:
            raise ValueError("the central directory is damaged")
        method, = struct.unpack_from("<H", entries, at + 10)
        packed, plain, names, extras, comments = struct.unpack_from("<IIHHH", entries, at + 20)
        header, = struct.unpack_from("<I", entries, at + 42)
        name = entries[at + 46 : at + 46 + names].decode("utf-8")
        extra, stop = at + 46 + names, at + 46 + names + extras
        while extra + 4 <= stop:
            kind, width = struct.unpack_from("<HH", entries, extra)
            if kind == 1:  # ZIP64: eight bytes for each field that is full in the entry, in this order
                wide = iter(struct.unpack_from(f"<{width // 8}Q", entries, extra + 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra += 4 + width
        out[name] = Member(name, method == 0, packed, header)
        at = stop + comments
    return out


def stored_start(file: BinaryIO, member: Member) -> int:
    """Offset of a stored member's first byte in the package."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed, so its bytes can't be read by range")
    local = read_range(file, member.header, 30)
    if local[:4] != _LOCAL:
        raise ValueError(f"{member.name} has no local header")
    names, extras = struct.unpack_from("<HH", local, 26)
    return member.header + 30 + names + extras
