"""Generator for a small dataset that covers the feed's edge cases.

All data is synthetic, and much of it is deliberately corrupted. Low-cardinality values produce many
ties and duplicates. Keys are skewed: one SIM, number and gateway account for a third of the rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from meterline.layout import FIELDS
from tests.feed import Record, format_line, make_raw_table, make_record, utc

FLEET_NUMBER = "999100000001"
HISTORY_PARTS = 20

_SIMS = [f"9990100000000{n:02}" for n in range(24)]
_SHARED_DEVICES = ["0" * 15, "12345", *(f"00000000000009{n}" for n in range(6))]
_SHORT_LOCATIONS = ["27447297", "256", "0", "-1", "268435456", "2147483648"]
_URLS = [
    "HTTP://Video.Example/a|b",
    "video.example:80",
    "https://ünï.example?q",
    "http:///",
    "#",
]
_DIRTY_VALUES = [
    None,
    "",
    " ",
    "\\N",
    "n/a",
    " 12 ",
    "+7",
    "-3",
    "12.5",
    "1e3",
    "9" * 20,
    "9" * 21,
    "é😀",
]
_DIRTY_VALUES += [
    "20240230120000",
    "20240301240000",
    "19700101000000",
    "2024-03-01",
    "202403",
]
_DIRTY_VALUES += [
    "1_000",
    "0x10",
    ".5",
    "-" + "9" * 20,
    "20240301120060",
    "21480101000000",
]
_HISTORY_FILES = [
    *(f"202403{day:02}/data_gw{day % 2}_{day:04}.add" for day in (1, 2, 3, 4, 7, 8)),
    "resent/data_gw1_0001.add",
    "bare.add",
]
_INPUT_FILES = [
    "20240308/data_gw0_0012.add",
    "20240308/data_gw1_70000.add",
    "day=9/a b+c%20[1]{é}.add",
    "_late/data_gw0_0012.add",
]
_OTHER_FILES = [
    "top.add",
    "a/b/deep.add",
    "a/x.ADD",
    "a/x.add.tmp",
    "a/_x.add",
    "a/.x.add",
]


def _skewed_choice(rng: Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _phone_number_for_sim(sim: str) -> str:
    return FLEET_NUMBER if sim in _SIMS[:3] else f"9992000000{sim[-2:]}"


def _random_timestamp(rng: Random) -> datetime:
    """Pick from a small set of timestamps across ten days, some just before midnight."""
    hour = utc(2024, 2, 27, rng.choice([9, 23])) + timedelta(days=rng.randrange(10))
    return hour + timedelta(seconds=rng.choice([0, 0, 1, 299, 300, 900, 1801, 3599]))


def _random_valid_record(rng: Random) -> Record:
    def format_timestamp(timestamp: datetime, offset_seconds: int = 0) -> str:
        return f"{timestamp + timedelta(seconds=offset_seconds):%Y%m%d%H%M%S}"

    sim = _skewed_choice(rng, _SIMS)
    start = _random_timestamp(rng)
    volume = rng.choice([0, 999, 2**20, 2**28])
    location = f"999001{rng.randrange(3):010}99900100{rng.randrange(8) * 256 + rng.randrange(2):08}"
    slots = {rng.choice([1, 1, 2, 10]) for _ in range(rng.randrange(3))}
    slot_fields = {
        name: rng.choice([0, 1, 2, 3, -1])
        for name in FIELDS
        if name.endswith(tuple(f"_{slot}" for slot in slots))
    }
    return make_record(
        rng.randrange(300),
        cdr_sub_id=rng.choice([0, 0, 1]),
        re_rating_times=rng.choice([0, 0, 0, 0, 1, 3]),
        split_cdr_reason=rng.choice([None, "", "V"]),
        create_date=format_timestamp(start, rng.choice([60, 7200])),
        start_date=format_timestamp(start),
        end_date=format_timestamp(
            start, rng.choice([-5, 0, 1, 299, 900, 901, 4000, 86400, 86401])
        ),
        cust_local_start_date=format_timestamp(start, -6 * 3600),
        start_time_of_billcycle=f"{start:%Y%m}01000000",
        session_id=f"gw{_skewed_choice(rng, [0, 1, 2])}.core.example;{start:%d};{rng.randrange(4)}-5",
        hot_seq=rng.randrange(5),
        calling_party_imsi=sim,
        calling_party_number=_phone_number_for_sim(sim),
        default_acct_id=_phone_number_for_sim(sim),
        imei=rng.choice(_SHARED_DEVICES) if rng.random() < 0.03 else f"0{sim[1:]}",
        calling_cell_id=(
            rng.choice(_SHORT_LOCATIONS) if rng.random() < 0.2 else location
        ),
        be_id=rng.choice([101, 101, 102]),
        main_offering_id=rng.choice([7, 7, 8]),
        rating_group=rng.choice([10, 20]),
        rat_type=rng.choice([1, 6]),
        roam_state=rng.choice([0, 0, 0, 3]),
        calling_roam_country_code=rng.choice([1, 2]),
        calling_roam_network_code=5,
        apn="internet",
        url=(
            rng.choice(_URLS)
            if rng.random() < 0.7
            else f"h{rng.randrange(999)}.example"
        ),
        total_flux=volume,
        up_flux=volume // rng.choice([2, 10]),
        down_flux=volume // rng.randrange(1, 9),
        rate_usage=volume,
        free_unit_amount_of_flux=rng.choice([0, 0, 2]),
        elapse_duration=rng.choice([0, 7, 60]),
        debit_amount=rng.choice([0, 2, 3, -4, 50_000, 400_000]),
        debit_from_prepaid=rng.choice([0, 2]),
        total_tax=rng.choice([0, 1]),
        fu_charging_offer_id=rng.choice(["", "5"]),
        filename=rng.choice([None, "plain", "/export/", "/export/one", "/other/one"]),
        **slot_fields,
    )


def _records(rng: Random, count: int) -> list[Record]:
    def corrupt_fields(record: Record) -> Record:
        return record | {
            name: rng.choice(_DIRTY_VALUES) for name in record if rng.random() < 0.04
        }

    def clear_identifier(record: Record) -> Record:
        field = rng.choice(
            ["calling_party_imsi", "calling_party_number", "be_id", "rating_group"]
        )
        return record | {field: rng.choice([None, ""])}

    originals = [corrupt_fields(_random_valid_record(rng)) for _ in range(count)]
    duplicates = [
        *rng.choices(originals, k=count // 10),
        *[_random_valid_record(rng)] * (count // 10),
    ]
    rows = [
        *originals,
        *duplicates,
        *map(clear_identifier, originals[: count // 8]),
        {},
    ]
    rng.shuffle(rows)
    return rows


def _generate_raw_rows(rng: Random) -> list[dict]:
    def vary_field_count(line: str) -> str:
        truncated = "|".join(line.split("|")[:30])
        return rng.choice(
            [line] * 6 + [line.rpartition("|")[0], f"{line}|x|y", f"|{line}", truncated]
        )

    files = {
        path: [vary_field_count(format_line(record)) for record in _records(rng, 40)]
        for path in _INPUT_FILES
    }
    files["resent/data_gw0_0012.add"] = ["", *files[_INPUT_FILES[0]], " \t"]
    files["resent/reversed.add"] = files[_INPUT_FILES[0]][::-1]
    files["a/framed.add"] = ["#HEADER|1", '""|"quoted"', "TRAILER"]
    timezones = ["UTC-06", "UTC+01", "UTC+1", "60"]
    files["_late/data_gw0_0012.add"] += [
        format_line(make_record(timezone_of_sgsn=tz)) for tz in timezones
    ]
    files["a/blank.add"] = ["", "  "]
    files |= {path: [format_line(make_record())] for path in _OTHER_FILES}
    rows = [
        {"file_path": path, "line_no": line_no, "line": line}
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    rng.shuffle(rows)
    return rows


def _random_period(rng: Random) -> tuple[datetime, datetime | None]:
    start = _random_timestamp(rng) + timedelta(microseconds=rng.choice([0, 0, 1, -1]))
    return start, rng.choice([None, _random_timestamp(rng), start + timedelta(days=1)])


def _generate_subscriptions(rng: Random) -> list[dict]:
    def make_subscription(subscription_id: int, sim: str) -> dict:
        valid_from, valid_to = _random_period(rng)
        return {
            "subscription_id": subscription_id,
            "calling_party_number": rng.choice(
                [_phone_number_for_sim(sim)] * 8 + [None, "1"]
            ),
            "calling_party_imsi": rng.choice([sim] * 8 + [None, ""]),
            "main_offering_id": rng.choice(["7", "7", None, "n/a"]),
            "be_id": rng.choice(["101", "101", ""]),
            "valid_from": valid_from,
            "valid_to": valid_to,
        }

    return [make_subscription(i, _skewed_choice(rng, _SIMS[:-2])) for i in range(120)]


def _generate_requests(rng: Random) -> list[dict]:
    def make_request(request_id: int, phone: str) -> dict:
        start, end = _random_period(rng)
        is_fleet = phone == FLEET_NUMBER
        return {
            "request_id": request_id,
            "request_kind": rng.choice(["itemise", "erase"] * 4 + ["ERASE"]),
            "calling_party_number": rng.choice(
                [phone] * 6 + [f" +{phone}", f"9-{phone}", None]
            ),
            "period_start": start if is_fleet else rng.choice([start, start, None]),
            "period_end": start + timedelta(seconds=300) if is_fleet else end,
        }

    return [
        make_request(i, _phone_number_for_sim(_skewed_choice(rng, _SIMS)))
        for i in range(150)
    ]


def write_tables(data_dir: Path, seed: int = 0) -> None:
    rng = Random(seed)
    history = [
        record | {"raw_filename": _skewed_choice(rng, _HISTORY_FILES)}
        for record in _records(rng, 900)
    ]
    (data_dir / "cdr_records.parquet").mkdir()
    for part in range(HISTORY_PARTS):
        path = data_dir / "cdr_records.parquet" / f"{part}.parquet"
        pq.write_table(make_raw_table(history[part::HISTORY_PARTS]), path)

    def random_arrival_time() -> datetime:
        return utc(2024, 3, rng.choice([2, 8, 10]), 0, 0, 0, rng.choice([0, 500_000]))

    landing_paths = [
        *_HISTORY_FILES[1:],
        *_INPUT_FILES[:-1],
        *_OTHER_FILES,
        "a/empty.add",
    ]
    # The resent file was loaded in the same run that reloaded the original with the same name.
    loads = [(0, 1), (0, 2), (0, 2), (6, 2), (1, 1), (2, 3), (2, 4), (2, 5), (3, 1)]
    manifest = [
        (_HISTORY_FILES[file_index], utc(2024, 3, day)) for file_index, day in loads
    ]
    manifest += [(_INPUT_FILES[0], utc(2024, 3, 8)), ("a/gone.add", utc(2024, 3, 1))]
    tables = {
        "cdr_lines": _generate_raw_rows(rng),
        "landing_files": [
            {
                "file_path": path,
                "modified_at": random_arrival_time(),
                "size_bytes": 0 if "empty" in path else 9,
            }
            for path in landing_paths
        ],
        "processed_files": [
            {"filename": path, "load_date": load_date} for path, load_date in manifest
        ],
        "subscriptions": _generate_subscriptions(rng),
        "subscriber_requests": _generate_requests(rng),
        "radio_sites": [
            {"enodeb": enodeb, "region_name": region, "site_kind": "tower"}
            for enodeb, region in {
                "0": "Süd",
                "1": "Süd",
                "2": None,
                "03": "N",
                "4": "N",
            }.items()
        ],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
