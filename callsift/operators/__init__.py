"""DataFrame operators: validation, cleaning, upsert, audit, reports, quality trends and fault injection."""
