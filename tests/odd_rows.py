"""A small installation full of awkward rows. All text, corrupted or not, is made up for the tests.

Rows are drawn from short lists, so that repeats, ties and matches between tables are common.
"""

from __future__ import annotations

import math
from datetime import timedelta
from itertools import product
from random import Random

from feedmart.model import (
    ADS,
    BLOCKLISTS,
    FEED_LINES,
    FEED_MANIFEST,
    FEED_RESPONSES,
    IP_MAPPING,
    LAKE,
    LAKE_AUDIT,
    LAKE_STAGE,
    MALWARE,
    STAGED_RECORDS,
    URL_MAPPING,
    WAREHOUSE,
    WAREHOUSE_AUDIT,
    WAREHOUSE_STAGE,
    Table,
)
from tests.support import day, key

HOSTS = (
    *(
        "a.example",
        "A.example",
        "a.example.",
        "www.a.example",
        "x.www.a.example",
        "ba.example",
    ),
    *(
        "b.test",
        "c.test",
        "d.test",
        "e.b.test",
        "localhost",
        "#",
        ".",
        "a..example",
        "-a.example",
    ),
    *(
        "o'neil.example",
        "back\\slash.example",
        "İ.example",
        "*.b.test",
        "b.test/x.js",
        "10.0.0.1",
    ),
    *("ｚ.example", "\U0001f600.example", "\U0001f600" * 255, "l" * 64 + ".test"),
    *("h" * 250 + ".test", "h" * 251 + ".test", "a." * 126 + "b"),
)
ADDRESSES = (
    *(
        "0.0.0.0",
        "0.0.0.0",
        "127.0.0.1",
        "::1",
        "192.0.2.7",
        "256.1.1.1",
        "cafe",
        "b.test",
    ),
    *("2001:db8:0:0:0:0:0:1", "2001:db8:0:0:0:0:0:12"),
)
HOSTS_LINES = (
    *(
        "{ip} {host}",
        "0.0.0.0 {host}",
        "0.0.0.0 {host}",
        "{host}",
        "{host}",
        " {ip}\t{host}\r",
    ),
    *(
        "{ip}\xa0{host}\x1f",
        "\u3000{host}\u2028",
        "{ip} {host} alias.test",
        "{host} # note",
    ),
    *("{ip} {host}#note", "\t# {host}", "\ufeff# title", "||{host}^", "", " \r"),
)
ADBLOCK_LINES = (
    *("||{host}^", "||{host}^", "||{host}^", "||{host}^$third-party\r", "@@||{host}^"),
    *(
        " \t@@||{host}^",
        "! ||{host}^",
        "|||{host}^||c.test^",
        "\x85||{host}^",
        "||a|b^",
        "||^",
    ),
    *("||{host}", "||{host} ^", "||{host}" + " " * 300 + "^", "0.0.0.0 {host}", ""),
)
PAYLOADS = (
    *(
        '{"ip": "", "url": "a.example"}',
        '{"url": " a ", "ip": null}',
        ' {"url": "a.example"}\n',
    ),
    *(
        '{"url": 12}',
        '{"url": "12"}',
        '{"url": ["s"]}',
        '{"url": {"s": 1}}',
        '{"url": false}',
    ),
    *(
        '{"url": 1, "url": "last"}',
        '{"url": "first", "url": 1}',
        '{"URL": "a"}',
        "{}",
        "[]",
        "",
    ),
    *(
        '{"\\u0075rl": "\\"\\\\\\n\\ud83d\\ude00"}',
        '{"url": null}',
        '{"url": "a",}',
        "null",
        None,
    ),
    *(
        "{'url': 'a'}",
        '{"url": "a"} x',
        '{"url": "a"},{"end": 0}',
        '[{"url": "a"}]',
        '{"url": "a',
    ),
    *(
        '{"url": NaN}',
        '{"url": "a"}]',
        '{"url": "tab\there"}',
        '{"ip": "", "url": "a", "x": 1}',
    ),
)

SOURCES = (
    *(
        f"https://lists.example/{name}"
        for name in ("hosts", "rules.txt", "RULES.TXT", "a.txt?v=1")
    ),
    *(f"https://Other.example/{name}" for name in ("ｚ.txt", "\U0001f600.txt", "it's")),
    "no-scheme.txt",
)
MIRROR, FAILING, SILENT = (
    f"ftp://mirror.example/{name}" for name in ("hosts", "gone", "silent")
)

RUNS = (day(3), day(4), day(6))
TIMESTAMPS = (None, day(-40), day(-30), day(-2), day(-1), day(0), day(0), day(0))


def generate_edge_case_tables(seed: int = 1) -> dict[Table, list[tuple]]:
    """Generate rows for every input table, satisfying only the invariants jobs may rely on."""
    rng = Random(seed)
    ips = (*ADDRESSES, "", "", None, "::1" + " " * 30)
    urls = (*HOSTS, "", None, "a.example\n")
    ads = [tuple(map(rng.choice, (ips, urls, TIMESTAMPS))) for _ in range(250)]
    malware = [tuple(map(rng.choice, (urls, TIMESTAMPS))) for _ in range(25)]
    staged = product((ADS.name, MALWARE.name, "Malware", None), PAYLOADS * 2)

    def simulate_partial_load(rows) -> list[tuple]:
        sampled_rows = (row for row in dict.fromkeys(rows) if rng.random() < 0.7)
        return [(*row, rng.choice(TIMESTAMPS[:5])) for row in sampled_rows]

    return {
        FEED_MANIFEST: _generate_manifest_rows(),
        FEED_RESPONSES: _generate_response_rows(rng),
        FEED_LINES: _generate_archive_rows(rng),
        STAGED_RECORDS: [
            (record_id, *record) for record_id, record in enumerate(staged)
        ],
        ADS.lake: ads + ads[:20],
        MALWARE.lake: malware + malware[:5],
        IP_MAPPING.table: simulate_partial_load((key(ip), ip or None) for ip in ips),
        URL_MAPPING.table: simulate_partial_load(
            (key(url), url if url != "b.test" else None) for url in HOSTS
        ),
        ADS.fact.table: simulate_partial_load(
            (key(ip), key(url)) for ip, url, _ in [*ads, ("x", "y", None)]
        ),
        MALWARE.fact.table: simulate_partial_load((key(url),) for url in urls),
        LAKE_AUDIT: _generate_lake_audit_rows(rng),
        WAREHOUSE_AUDIT: _generate_warehouse_audit_rows(rng),
    }


def _generate_manifest_rows() -> list[tuple]:
    entries = [
        (ADS.name, source) for source in (*SOURCES[:5], SOURCES[0], MIRROR, SILENT)
    ]
    entries += [
        (MALWARE.name, source) for source in (SOURCES[1], *SOURCES[5:7], FAILING)
    ]
    entries += [("phishing", source) for source in SOURCES[:2]]
    return [((i - 3) * 2**40, *row) for i, row in enumerate(entries)]


def _lines(rng: Random, source: str) -> list[str]:
    templates = rng.choices(
        ADBLOCK_LINES if source.endswith(".txt") else HOSTS_LINES, k=30
    )
    return [
        template.format(ip=rng.choice(ADDRESSES), host=rng.choice(HOSTS))
        for template in templates
    ]


def _generate_response_rows(rng: Random) -> list[tuple]:
    responses = [
        (source, 200, "\n".join(_lines(rng, source))) for source in SOURCES[:-2]
    ]
    responses += [
        responses[0],
        (MIRROR, 200, responses[0][2]),
        (SOURCES[1], 206, "||partial.test^"),
    ]
    responses += [
        (SOURCES[-2], 200, "\ufeff0.0.0.0 marked.test\n"),
        (SOURCES[-1], 200, None),
    ]
    responses += [
        (SOURCES[-1], 200, ""),
        (FAILING, 404, "not found"),
        (SILENT, None, None),
    ]
    end_times = (
        None,
        *(day(8) + timedelta(seconds=seconds) for seconds in (-1, 0, 0.3, 160.5)),
    )
    return [
        (i, *response, day(8), rng.choice(end_times))
        for i, response in enumerate(responses)
    ]


def _generate_archive_rows(rng: Random) -> list[tuple]:
    rows = [(FAILING, RUNS[0], 404, 1, "not found", RUNS[0])]
    for source, run_ts in product(SOURCES, RUNS):
        status = rng.choice((200, 200, 200, 200, 503))
        for i, line in enumerate([*_lines(rng, source), None]):
            delay = timedelta(
                hours=rng.choice((-0.5, 0, 1, 1 + 1e-9, 1.75, 24, 25.5, 50))
            )
            rows.append((source, run_ts, status, 7 * i - 70, line, run_ts + delay))
    rows += [(MIRROR, *row[1:]) for row in rows if row[0] == SOURCES[0]]
    return rows + rng.sample(rows, 100)


def _generate_lake_audit_rows(rng: Random) -> list[tuple]:
    counts = (None, 0, 0, 5, 10, 10, 10, 20, 21, 400)
    minutes = (None, math.nan, math.inf, -0.0, 0.01, 0.5, 2.25)
    stages = (LAKE_STAGE, "other")
    tables = (ADS.name, MALWARE.name)
    return [
        (
            day(n),
            stage,
            LAKE,
            table,
            source,
            rng.choice(counts),
            7,
            rng.choice(minutes),
            None,
        )
        for n, stage, table, source in product(
            range(-12, 4), stages, tables, SOURCES[:3]
        )
        if rng.random() < 0.9
    ]


def _generate_warehouse_audit_rows(rng: Random) -> list[tuple]:
    table_names = [table.name for table in BLOCKLISTS.warehouse] + ["other"]
    return [
        (day(n), stage, WAREHOUSE, table_name, rng.choice((None, 1, 2, 3)), 0.25, None)
        for n, stage, table_name in product(
            range(-14, 1), (WAREHOUSE_STAGE, "other"), table_names
        )
        if rng.random() < 0.9
    ]
