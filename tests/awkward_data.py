"""Small datasets sampled from a few edge-case values, so that ties, nulls and key collisions are common.

All names, addresses and malformed strings are synthetic test data.
"""

import json
import math
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from varve.sources.datasets import DATASET_SCHEMAS, dataset_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

DAYS = [date(2026, 3, 2), date(2026, 3, 3), date(2026, 3, 6)]
# Timestamps on both sides of midnight in Bangkok and in UTC.
TIMES = [
    midnight + timedelta(microseconds=offset)
    for midnight in (
        datetime(2026, 2, 27, 17, tzinfo=UTC),
        datetime(2026, 3, 1, tzinfo=UTC),
    )
    for offset in (-1, 0, 1)
]
INGESTION_TIMES = [
    datetime(2026, 3, day, hour, tzinfo=UTC) for day in (4, 5, 6) for hour in (0, 23)
]
VERSION_DAYS = [date(2026, 2, 1), date(2026, 2, 28), date(2026, 3, 1)]
FEEDS = [*["nasdaq", "nyse", "amex", "sp500"] * 2, "nasdaq", "NYSE", "a/b=c: [50%]*"]
SYMBOLS = [
    "AB",
    "ab",
    "AB.C",
    "AB-C",
    "AB^D",
    " AB",
    "\tXY ",
    "XY",
    "NA",
    "",
    "inf",
    "Ａ",
    "\U0001f600",
]
NAMES = [
    None,
    "",
    " ",
    "Ash",
    "ash",
    "Ash ",
    "Straße",
    "Åsa",
    "Infinity",
    "～",
    "\U0001f600",
]
LIST_NAMES = [
    *NAMES,
    'A, "B"',
    "a\nb",
    "a\r\nb",
    "a\r",
    "b\\",
    '\\"',
    '""',
    "#x",
    "a\x00b",
    "NA",
    "X WARRANTS",
]
CODES = [None, "", "USD", "usd", "EUR", "EUR ", "XTS", "CODE_TOO_LONG"]
CURRENCY_KEYS = ["0007", "7", "0012", "9999", "", "K1", "00000000001"]
NUMBERS = [
    None,
    0.0,
    -1.5,
    5e7,
    6e7,
    1.25e11,
    1e300,
    5e-324,
    math.nan,
    math.inf,
    -math.inf,
]

PAYLOAD_VALUES = {
    "longName": ['"Ash"', '""', "null", '"\\u00c5sa \\"A\\""', '"Infinity"'],
    "symbol": ['"ZZ"', "null"],
    "marketCap": [
        "0",
        "0.0",
        "-0",
        "0e3",
        "null",
        "7",
        "12.5",
        "1e21",
        '"8"',
        '"Infinity"',
        '"n/a"',
        "9" * 25,
    ],
    "trailingPE": ["1.5", '"-inf"', '" 2.5 "', '"-.5"', '"1e3"', '""'],
    "fullTimeEmployees": ["12", "-3", "1.5", "null", '"many"'],
    "zip": ['"007"', '"007"', '"007"', "8", '"0x10"', '"NaN"'],
    "currency": ['"USD"', "null"],
    "Currency": ['"usd"'],
    "a.b`c": ["true", "false", "null"],
    "": ["1"],
    "officers": ["[]", '[{"longName":"inner"}]', '{"marketCap":5}'],
}
MALFORMED_JSON = [
    *[None, "", " ", "null", "7", '"{}"', "[{}]", "<html>"],
    *['{"a": 1', '{"a": 1} x', "{}{}", "{},{}", "{'a': 1}"],
]
CSV_FIELDS = [
    *["AX", "AX", "NA", "", '""', " a ", '"a,b"', '"a""b"', "C\xf4te", "\x85", "a\tb"],
    *[r"\u00c5land", r"\xe9\x22\x2c", r"a\b", "\\", r"\u12", r"\\u0041", r"\x5cu0041"],
]
CSV_NUMBERS = [
    "4",
    "004",
    "4.0",
    '"8"',
    "12345",
    "4.5",
    "-4",
    " 4",
    "n/a",
    "",
    "1234567890",
    r"\x34",
]

SKEWED_KEYS = {
    "bronze_countries": {"iso2": "AX"},
    "bronze_profiles": {"feed": "nyse", "symbol": "AB"},
    "customer_changes": {"customer_id": 7},
    "dim_customer": {"customer_id": 7},
    "company_updates": {"company_symbol": "AB", "exchange_key": 1},
    "dim_company": {"company_symbol": "AB", "exchange_key": 1},
}


def write_datasets(
    output_dir: Path, rows_by_dataset: Mapping[str, Sequence[Mapping]]
) -> str:
    """Write every dataset as Parquet. Datasets not in ``rows_by_dataset`` are empty, and missing values are null."""
    for name, ddl in DATASET_SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        table = pa.Table.from_pylist(list(rows_by_dataset.get(name, [])), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_datasets(output_dir: Path, seed: int) -> str:
    rng = Random(seed)
    rows_by_dataset = {
        **_generate_market_data(rng),
        **_generate_master_data(rng),
        **_generate_company_data(rng),
        **_generate_customer_data(rng),
    }
    rows_by_dataset |= _generate_lookup_data(rng)
    return write_datasets(output_dir, rows_by_dataset)


def write_skewed_datasets(output_dir: Path, source_dir: str) -> str:
    """Copy the datasets, giving each in ``SKEWED_KEYS`` a hot key with half its rows, enough to trigger a split."""
    for name in DATASET_SCHEMAS:
        table = pq.read_table(dataset_path(source_dir, name))
        if name in SKEWED_KEYS:
            table = pa.concat_tables([table] * math.ceil(12_000 / len(table)))
            # Seed on the first column so that duplicate rows stay identical.
            hot_key_mask = [
                Random(str(value)).random() < 0.5
                for value in table.column(0).to_pylist()
            ]
            for column, hot_key in SKEWED_KEYS[name].items():
                skewed_values = pc.if_else(
                    hot_key_mask, pa.scalar(hot_key, table[column].type), table[column]
                )
                table = table.set_column(
                    table.column_names.index(column), column, skewed_values
                )
        if name == "customer_snapshot":
            hot_key_update = {
                **SKEWED_KEYS["dim_customer"],
                "datetime_updated": TIMES[0],
            }
            table = pa.concat_tables(
                [table, pa.Table.from_pylist([hot_key_update], table.schema)]
            )
        pq.write_table(table, dataset_path(str(output_dir), name))
    return str(output_dir)


def _generate_rows(
    rng: Random, count: int, id_column: str | None = None, repeats: bool = True, **pools
) -> list[dict]:
    """Generate shuffled rows, sampling each column from its value pool or calling its factory function."""
    rows = [
        {
            name: pool() if callable(pool) else rng.choice(pool)
            for name, pool in pools.items()
        }
        for _ in range(count)
    ]
    if id_column is not None:
        rows = [{**row, id_column: 3 * index - 5} for index, row in enumerate(rows)]
    if repeats:
        rows += rng.choices(rows, k=count // 6)
    return rng.sample(rows, len(rows))


def _format_json_object(members: Sequence[tuple[str, str]]) -> str:
    return (
        " {"
        + ",\n".join(f"{json.dumps(key)} : {value}" for key, value in members)
        + " }\n"
    )


def _generate_market_data(rng: Random) -> dict[str, list[dict]]:
    def generate_payload() -> str | None:
        if rng.random() < 0.25:
            return rng.choice(MALFORMED_JSON)
        keys = rng.choices([*PAYLOAD_VALUES, "marketCap"], k=rng.choice([0, 2, 8, 12]))
        return _format_json_object(
            [(key, rng.choice(PAYLOAD_VALUES[key])) for key in keys]
        )

    def generate_contact() -> str | None:
        return rng.choice([None, None, "", str(rng.randrange(120))])

    sectors = [None, "", "Energy", "Energy", "Health"]
    listings = _generate_rows(
        rng,
        700,
        "line_id",
        repeats=False,
        feed=FEEDS,
        list_date=DAYS,
        symbol=[None, *SYMBOLS],
        security_name=LIST_NAMES,
        market_cap=NUMBERS + [9e9] * 9,
        volume=[None, 10_000, 10_001, 2**53, 70_000, 80_000],
        sector=sectors,
        industry=[*sectors, "Blank Checks", "blank checks"],
    )
    responses = _generate_rows(
        rng,
        600,
        "response_id",
        feed=FEEDS,
        run_date=[*DAYS, date(2026, 3, 7)],
        symbol=SYMBOLS,
        fetched_at=[*TIMES, datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)],
        error_text=[None] * 8 + ["", "429 slow down", "HTTP 429"],
        payload=generate_payload,
    )
    profiles = _generate_rows(
        rng,
        250,
        "record_id",
        feed=[*FEEDS, ""],
        symbol=SYMBOLS * 3 + [f"S{number}" for number in range(50)],
        **dict.fromkeys(
            [
                "short_name",
                "long_name",
                "display_name",
                "business_summary",
                "city",
                "country",
            ],
            NAMES,
        ),
        exchange_code=[None, "", "NMS", "nms"],
        sector=sectors,
        industry=sectors,
        currency=CODES,
        phone=generate_contact,
        website=generate_contact,
        fax=[None, "inf", "-inf", "INF", " inf", "-Infinity"],
        first_trade_date=[None, date(1500, 1, 1), date(2001, 2, 3)],
        employees=[None, -1, 0, 40, 2**31 - 1],
        total_revenue=[None, -5, 0, 10**6, 2**63 - 1],
        market_cap=[None, -(2**63), 0, 5, 5, 2**63 - 1],
        trailing_pe=NUMBERS,
        ingested_time=[*TIMES, datetime(2026, 2, 23, tzinfo=UTC)],
    )
    return {
        "symbol_lists": listings,
        "profile_responses": responses,
        "bronze_profiles": profiles,
    }


def _generate_master_data(rng: Random) -> dict[str, list[dict]]:
    def generate_csv_line() -> bytes:
        fields = rng.choices(
            CSV_FIELDS * 3 + ['"open', 'st"ray', '"a"b'],
            k=rng.choice([0, 4, 6] + [5] * 12),
        )
        if fields:
            fields[2] = rng.choice(CSV_NUMBERS)
        return ",".join(fields).encode("latin-1")

    def generate_currency_json() -> str:
        attributes = {
            "name": [
                '"Euro"',
                '""',
                "null",
                json.dumps("\U0001f600" * 30),
                json.dumps("n" * 30 + " "),
            ],
            "Name": ['"other"'],
            "sign": ['"\\u20ac"', "null"],
            "digits": ["2", '"02"', "2.0", "-1", '"x"', "null", "1234567890"],
        }

        def generate_entry() -> str:
            names = rng.sample(list(attributes), rng.randrange(5))
            return _format_json_object(
                [(name, rng.choice(attributes[name])) for name in names]
            )

        entries = [
            (code, generate_entry())
            for code in rng.choices([*CODES[1:], "NEW", "É"], k=rng.randrange(5))
        ]
        malformed = [
            rng.choice(MALFORMED_JSON[1:]),
            _format_json_object([*entries, ("BAD", rng.choice(["1", "null", "[]"]))]),
        ]
        return rng.choice(malformed + [_format_json_object(entries)] * 5)

    csv_lines = _generate_rows(
        rng,
        250,
        "file_id",
        repeats=False,
        line_no=range(1, 12),
        received_at=TIMES[2:],
        raw_line=generate_csv_line,
    )
    countries = _generate_rows(
        rng,
        200,
        iso2=[None, "", "AX", "ax", "NA"],
        iso3=[None, "", "ALA"],
        iso_num=[None, 0, -7, 7, 1234, 12345, 12346, -(2**31)],
        country=NAMES,
        country_common=NAMES,
        ingested_time=TIMES,
    )
    dim_currency = _generate_rows(
        rng,
        14,
        currency_key=CURRENCY_KEYS,
        currency_name=[None, "Euro", "n" * 30, "n" * 31, "n" * 30 + " "],
        currency_iso_code=CODES,
        **dict.fromkeys(["created_at", "updated_at", "expiry_date"], [None, *TIMES]),
        is_current=[True, False],
        effective_date=TIMES,
    )
    currency_files = _generate_rows(
        rng,
        60,
        "file_id",
        repeats=False,
        received_at=TIMES,
        json_text=generate_currency_json,
    )
    return {
        "country_csv_lines": csv_lines,
        "bronze_countries": countries,
        "currency_files": currency_files,
        "dim_currency": dim_currency,
    }


def _generate_company_data(rng: Random) -> dict[str, list[dict]]:
    names = [*NAMES, *(f"Name {number}" for number in range(40))]
    shared_pools = {
        "company_symbol": [None, *SYMBOLS],
        "exchange_key": [None, 0, 1, 2],
        "company_fullname": names,
        "phone": [None, "1", "2"],
        "website": [None, "a.example"],
        "country_key": [None, 7, 8],
        "currency_key": [None, "none", *CURRENCY_KEYS],
    }
    dim_company = _generate_rows(
        rng,
        70,
        **shared_pools,
        company_key=range(50),
        created_at=[None, *TIMES],
        previous_name=names,
        name_change_date=[None, *VERSION_DAYS],
        is_current=[True, False],
        effective_date=VERSION_DAYS,
        expiry_date=[None, *VERSION_DAYS],
    )
    return {
        "dim_company": dim_company,
        "company_updates": _generate_rows(
            rng, 80, "company_key", **shared_pools, created_at=TIMES
        ),
    }


def _generate_lookup_data(rng: Random) -> dict[str, list[dict]]:
    exchanges = [
        (-(2**40), "NMS"),
        (0, "NMS"),
        (1, ""),
        (2, "NMS"),
        (3, None),
        (2**40, "nms"),
    ]
    industries = [None, "", "Energy", "energy"]
    return {
        "dim_exchange": [
            {"exchange_key": key, "exchange_code": code, "exchange_name": code}
            for key, code in exchanges
        ],
        "dim_industry": _generate_rows(
            rng,
            8,
            "industry_key",
            repeats=False,
            industry=industries,
            sector=industries,
        ),
        "dim_location": _generate_rows(
            rng, 120, "location_key", repeats=False, city=NAMES, country=NAMES
        ),
    }


def _generate_customer_data(rng: Random) -> dict[str, list[dict]]:
    shared_pools = {
        "email": [None, "", "a@post.example", "A@post.example"],
        "first_name": [None, "～", "\U0001f600"],
    }
    ids = [None, None, *range(40)]
    times = [None, datetime(1500, 1, 1, tzinfo=UTC), *TIMES]
    flags = [True, False]
    changes = _generate_rows(
        rng,
        200,
        "change_id",
        customer_id=[7] * 15 + list(range(5, 50)),
        **shared_pools,
        datetime_updated=TIMES,
        is_deleted=[True, False, False],
        arrived_at=INGESTION_TIMES,
    )
    dim_customer = _generate_rows(
        rng,
        160,
        customer_id=[7] * 30 + ids,
        **shared_pools,
        **dict.fromkeys(["datetime_updated", "valid_from", "valid_to"], times),
        is_current=flags,
        is_active=flags,
    )
    snapshot = _generate_rows(
        rng, 45, customer_id=[*ids, 41, 42, 43], **shared_pools, datetime_updated=times
    )
    return {
        "customer_snapshot": snapshot,
        "customer_changes": changes,
        "dim_customer": dim_customer,
    }
