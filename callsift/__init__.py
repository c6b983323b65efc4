"""callsift: Spark jobs that turn raw call records into trusted tables and reports.

Stages: validate raw records (with a quarantine and a run audit), clean and
enrich the valid ones, upsert them into the stored calls table, and report on
it. Fault injection makes dirty copies of any table to test the rules.
"""

__version__ = "0.1.0"
