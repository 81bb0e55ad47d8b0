"""Standard-library archive extraction and CSV parsing, used as a reference for Spark results."""

import csv
import io
import random
import zipfile
import zlib
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq

from commerce_mart.schemas import MONEY_TYPE, RAW_TABLES, TIMESTAMP_TYPE
from commerce_mart.sources.archives import MEMBER_NAMES
from tests import odd_rows
from tests.support import create_zip_bytes


def members(data_dir: str) -> dict[int, dict[str, bytes] | None]:
    """Extract the expected members of each archive. Unreadable archives map to None."""
    extracted = {}
    for row in pq.read_table(f"{data_dir}/dataset_archives.parquet").to_pylist():
        try:
            with zipfile.ZipFile(io.BytesIO(row["content"])) as archive:
                names = [
                    name for name in MEMBER_NAMES.values() if name in archive.namelist()
                ]
                extracted[row["archive_id"]] = {
                    name: archive.read(name) for name in names
                }
        except (zipfile.BadZipFile, zlib.error):
            extracted[row["archive_id"]] = None
    return extracted


def files(data_dir: str, table: str) -> list[tuple[int, csv.DictReader]]:
    name = MEMBER_NAMES[table]
    return [
        (
            archive_id,
            csv.DictReader(io.StringIO(content[name].decode("utf-8-sig"), newline="")),
        )
        for archive_id, content in members(data_dir).items()
        if content and name in content
    ]


def value(text: str | None, data_type: str):
    parsers = {
        "string": str,
        "double": float,
        MONEY_TYPE: Decimal,
        TIMESTAMP_TYPE: datetime.fromisoformat,
    }
    try:
        if text and data_type == "int":
            number = float(text)
            return int(number) if number.is_integer() and abs(number) < 2**31 else None
        return parsers[data_type](text) if text else None
    except (ValueError, ArithmeticError):
        return None


def read_typed_rows(data_dir: str, table: str) -> list[tuple[int, dict]]:
    columns = RAW_TABLES[table].items()
    return [
        (
            archive_id,
            {name: value(record.get(name), data_type) for name, data_type in columns},
        )
        for archive_id, reader in files(data_dir, table)
        for record in reader
    ]


def generate_malformed_archives(seed: int) -> list[dict]:
    """Generate synthetic archives that are deliberately malformed or corrupted."""
    rng = random.Random(seed)
    tables = odd_rows.tables(seed)
    num_shards = 5

    def fuzz_field(cell, data_type):
        if data_type != "string" and rng.random() < 0.1:
            return rng.choice(
                ["n/d", "?", "1d", "1,5", "2.5", "225.0", "3e1", "99999999999"]
            )
        # Only reviews may have line breaks inside fields.
        return cell.replace("\n", "") if cell in odd_rows.INVALID_TIMESTAMPS else cell

    def build_member(table, shard):
        header = [name for name in RAW_TABLES[table] if rng.random() > 0.1] + ["extra"]
        rng.shuffle(header)
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for row in tables[table][shard::num_shards]:
            if table == "raw_order_reviews":
                noise = "".join(
                    rng.choices(['"', ",", "\\", "\n", "\r\n", " ", "\t", "#é"], k=4)
                )
                row = {**row, "review_comment_title": noise}
            row = {**row, "extra": rng.choice(["", 'a "b", c\\'])}
            writer.writerow(
                fuzz_field(row.get(n), RAW_TABLES[table].get(n, "string"))
                for n in header
            )
        writer.writerow([None] * len(header))
        return MEMBER_NAMES[table], buffer.getvalue().encode(
            rng.choice(["utf-8", "utf-8-sig"])
        )

    contents = [
        create_zip_bytes(build_member(table, shard) for table in RAW_TABLES)
        for shard in range(num_shards)
    ]
    edge_case_members = [
        ("orders_dataset.csv", "order_id\nreplaced\n"),
        ("orders_dataset.csv", "order_id,order_status\r\n"),
        ("sellers_dataset.csv", ""),
        ("backup/products_dataset.csv", "product_id\nnested\n"),
        ("CUSTOMERS_DATASET.CSV", "customer_id\ncapitals\n"),
    ]
    intact_members = [
        ("customers_dataset.csv", "customer_id\nok\n"),
        ("sellers_dataset.csv", "intact"),
    ]
    bad_checksum_zip = create_zip_bytes(intact_members, zipfile.ZIP_STORED).replace(
        b"intact", b"broken"
    )
    unreadable = [bad_checksum_zip, contents[0][:900], b"<html>", b""]
    contents += [create_zip_bytes(edge_case_members), create_zip_bytes([]), *unreadable]
    return [
        {
            "archive_id": archive_id,
            "received_at": datetime(2025, 1, 1),
            "content": content,
        }
        for archive_id, content in enumerate(contents, start=-1)
    ]
