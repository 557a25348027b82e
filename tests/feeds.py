"""Small feeds built by tests: files given as text become the three feed
tables.  All file contents here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tidyshard.sources.feed import Feed

FILES_DDL = "file_path string, arrived_at timestamp_ntz"
LINES_DDL = "file_path string, line_no long, line string"
REQUESTS_DDL = ("request_id long, run_id long, requested_at timestamp_ntz, "
                "file_path string, loaded_by string")


def lines_of(text: str, crlf: bool = False) -> list[str]:
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    return [line + "\r" if crlf else line for line in lines]


def make_feed(spark, files: dict[str, str], requests: list[tuple] = (), listed=None,
              crlf: bool = False, repeat_lines: tuple = ()) -> Feed:
    """``files`` maps a path to its text; ``requests`` holds (request_id,
    run_id, file_path, loaded_by); ``listed`` the paths in the listing
    (default: every file)."""
    base = dt.datetime(2026, 1, 1)
    listed = list(files) if listed is None else list(listed)
    file_rows = [(p, base + dt.timedelta(hours=i)) for i, p in enumerate(listed)]
    line_rows = []
    for path, text in files.items():
        for i, line in enumerate(lines_of(text, crlf), start=1):
            line_rows.append((path, i, line))
            if (path, i) in repeat_lines:
                line_rows.append((path, i, line))
    req_rows = [(rid, run, base + dt.timedelta(days=run), path, who) for rid, run, path, who in requests]
    return Feed(spark.createDataFrame(file_rows, FILES_DDL),
                spark.createDataFrame(line_rows, LINES_DDL),
                spark.createDataFrame(req_rows, REQUESTS_DDL))


# A hand-written shard covering the parsing, validation and dedup rules.
EDGE_SHARD = """order_id,order_date,region,category,customer,quantity,unit_price,currency
A1,2026-03-04,north,tools,C1,2,10.50,USD
A2,03/04/2026,  North , TOOLS,C1,1,$20.00,
A3,03-04-2026,south,paint,C2,4,"7,25", eur
A4,2026-3-4,,paint,C2,3 pcs,USD 5,USD
A5,2026-03-05,south,paint,C3,2.5,-4.00,USD
A6,2026-03-05,south,paint,C3,1,"1,234",USD
A1,2026-01-15,south,tools,C4,1,9.00,USD
A7,2026-02-01,south,tools,C5,1,3.00,USD
A7,2026-02-01,north,tools,C5,1,6.00,USD
A8,2026-01-01,north,tools,C6,0,1.00,USD
A8,2026-02-02,north,tools,C6,5,1.00,USD
,2026-03-04,north,tools,C1,1,1.00,USD
B1,,north,tools,C1,1,1.00,USD
B2,2026-02-30,north,tools,C1,1,1.00,USD
B3,2026-03-04,north,tools,C1,-3,1.00,USD
B4,2026-03-04,north,tools,C1,N/A,1.00,USD
B5,2026-03-04,north,tools,C1,99999999999,1.00,USD
B6,2026-03-04,north,tools,C1,1,free,USD
B7,2026-03-04,north,tools,C1,1,0.00,USD
B8,2026-03-04,north,tools,C1,1,"1,234.56",USD
B9,2026-03-04,north
"""
