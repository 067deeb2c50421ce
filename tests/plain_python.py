"""Pure-Python reference implementations used to verify the Spark readers."""

import csv
import io
import re
import zipfile

from tradepanel.functions.text import WHITE_SPACE
from tradepanel.schema import TARIFF_FIELDS

CSV_HEADER = (
    "NomenCode,Reporter_ISO_N,Year,ProductCode,Sum_Of_Rates,Min_Rate,Max_Rate,SimpleAverage,"
    "Nbr_NA_Lines,Nbr_Free_Lines,Nbr_AVE_Lines,Nbr_Dutiable_Lines,TotalNoOfValidLines,"
    "TotalNoOfLines,RateNote"
)


def parse_csv_records(text: str | None, fields=TARIFF_FIELDS) -> list[tuple]:
    lines = io.StringIO((text or "").removeprefix("\N{BYTE ORDER MARK}"), newline="")
    header, *rows = [row for row in csv.reader(lines) if row] or [[]]
    column_names = [re.sub("[^a-z0-9]", "", name.lower()) for name in header]
    records = []
    for row in rows:
        values = dict(
            zip(column_names, (value.strip(WHITE_SPACE) for value in row), strict=False)
        )
        selected = (values.get(field.replace("_", "")) for field in fields)
        records.append(
            tuple(None if value in ("", "NA") else value for value in selected)
        )
    return records


def make_zip(members, compression=zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items() if isinstance(members, dict) else members:
            archive.writestr(name, content)
    return buffer.getvalue()


def extract_zip(content: bytes | None) -> list[tuple[str, bytes]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        return [
            (member.filename, archive.read(member)) for member in archive.infolist()
        ]
    except zipfile.BadZipFile:
        return None


def extract_csv_members(content: bytes | None) -> list[tuple[str, bytes]]:
    outer = extract_zip(content) or []
    inner = [
        item
        for name, data in outer
        if name.endswith(".zip")
        for item in extract_zip(data) or []
    ]
    return [
        (name.split("/")[-1], data)
        for name, data in outer + inner
        if name.endswith("CSV")
    ]


def archive_records(archives: list[dict]) -> list[tuple]:
    return [
        (archive["archive_path"], name, *record)
        for archive in archives
        for name, data in extract_csv_members(archive["content"])
        for record in parse_csv_records(data.decode())
    ]


def file_records(files: list[dict]) -> list[tuple]:
    return [
        (file["file_path"], *record)
        for file in files
        if file["file_path"].endswith("CSV")
        for record in parse_csv_records(file["content"])
    ]
