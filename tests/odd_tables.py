"""Small input tables of edge-case rows. All values are synthetic."""

import random
from datetime import datetime
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.plain_python import CSV_HEADER, make_zip
from tradepanel.schema import MEASURES

NUMBERS = [
    "0",
    "0",
    "5",
    "5.00",
    "15",
    "2.5",
    "-3",
    "900",
    "1e1",
    "\t7\xa0",
    "5f",
    "NA",
    "",
    None,
]
PRODUCTS = ["010110", "010121", "010130", "010310", "285200", "28", "9999999", None]
CODES = ["abc", "rou", "usa", "chl", "per", "007", "x y", None]
REGISTERED_NAMES = ["Chile", "Peru", "Sudan", "Łøn", "USA", None]
NAMES = [*REGISTERED_NAMES, "CHILE", "Peru ", "Pero", "Côte d’Ivoire", ""]
REPORTER_TOKENS = [
    "ABC",
    "abc",
    "ROM",
    "ROU",
    "USA",
    "CHL",
    "PER",
    "007",
    ".hid",
    "a+b%41 c=d",
    "NULL",
]
TITLES = ["Pact", " Pact\xa0;pact;;Pact", "Accord; Pact", "", None]
TIMES = [
    datetime(2003, 1, 1),
    datetime(2003, 1, 1, 9),
    datetime(2015, 1, 1),
    datetime(2024, 2, 29),
]


def write_edge_case_tables(output_dir: Path, like: str) -> None:
    """Write the tables to ``output_dir``, using the schemas of the tables in directory ``like``."""
    for name, rows in _generate_tables(random.Random(7)).items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_rows(count: int, *choices) -> list[tuple]:
        sampled = [tuple(map(rng.choice, choices)) for _ in range(count)]
        return sampled + sampled[: count // 10]

    years = [*range(2001, 2009), 2020, 2021, 2**31 - 1, None]
    csv = f'{CSV_HEADER}\r\nH4,1,2012,010121,5,5,5,5,0,0,0,1,1,1,"a ""b"",\nc"\r\n\r\nH0,1,2002\n'
    inner_zip = make_zip({"MFN_H4_ROM_2012.CSV": csv, "notes.xml": "<a/>"})
    return {
        "tariff_lines": _generate_tariff_lines(rng),
        "tariff_files": [
            ("a/MFN_H4_ROM_2012.CSV", TIMES[0], csv),
            ("a/plain.CSV", TIMES[0], "\N{BYTE ORDER MARK}Year,Extra\n2003,x\nNA,y"),
            ("a/MFN_H4_USA_2012.csv", TIMES[0], csv),
            ("a/MFN_H4_CHL_2012.CSV", TIMES[0], CSV_HEADER),
            ("a/empty.CSV", TIMES[0], ""),
            ("a/null.CSV", TIMES[0], None),
        ],
        "tariff_archives": [
            (
                "a.ZIP",
                TIMES[0],
                make_zip({"MFN/a.zip": inner_zip, "MFN/b.zip": inner_zip[:50]}),
            ),
            ("b.ZIP", TIMES[0], None),
        ],
        "treaty_dyads": _with_titles(
            sample_rows(
                700, years, NAMES, NAMES, [0, 0, 0, 1, 1, 2, None], [None], TIMES
            )
        ),
        "trade_flows": sample_rows(
            2500,
            [0, 0, 6, 6, 2, None],
            ["import", "import", "export", "Export", None],
            years[:-2] + [None],
            CODES,
            [1, 2, None],
            CODES,
            PRODUCTS,
            [0, 1, 30, 700, 10**12, -5, None],
        ),
        "country_names": sample_rows(14, CODES, REGISTERED_NAMES, [None]),
        "country_aliases": [
            ("lon", "abc"),
            ("usa", "usa"),
            ("belgium", "blx"),
            ("perú", "zzz"),
        ],
        "country_codes": sample_rows(
            12, [1, 784, None], ["ABC", "ROU", " USA", "CHL", None], [None]
        ),
        "hs_concordance": sample_rows(12, *[PRODUCTS] * 6, [None], [None]),
    }


def _with_titles(dyads: list[tuple]) -> list[tuple]:
    return [(*dyad[:4], titles, dyad[5]) for dyad, titles in zip(dyads, cycle(TITLES))]


def _generate_tariff_lines(rng: random.Random) -> list[tuple]:
    lines = []
    years = [
        *map(str, range(2001, 2009)),
        " 2020.9",
        "2021",
        "2147483647",
        "3e9",
        "x",
        None,
    ]
    revisions = [
        "H0",
        "H1",
        "H2",
        "H3",
        "H4",
        "H4",
        " H4",
        "H5",
        "H6",
        "h2",
        "NA",
        None,
    ]
    for file_index in range(160):
        token = rng.choice(REPORTER_TOKENS)
        file_name = rng.choice(
            [f"M_{token}_1.CSV"] * 6 + [f"_{token}__1.CSV", f"{token}_1.CSV"]
        )
        year = rng.choice(years)
        received_at = rng.choice(TIMES)
        for line_no in range(12):
            lineage = (f"in_{file_index}_x/{file_name}", line_no, received_at)
            reporter = rng.choice(["784", "784.0", " 001", "x", None])
            key = (rng.choice(revisions), reporter, year, rng.choice(PRODUCTS))
            measures = [rng.choice(NUMBERS) for _ in MEASURES]
            note = rng.choice([None, None, " é ", "\N{GRINNING FACE}", "NA"])
            lines.append((*lineage, *key, *measures, note))
    return lines + lines[::7]
