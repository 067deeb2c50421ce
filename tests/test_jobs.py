"""End-to-end job tests, from raw inputs to published datasets."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import plain_python
from tradepanel.plans import queries
from tradepanel.plans.full_build import build_all
from tradepanel.schema import TARIFF_FIELDS
from tradepanel.sources.inputs import Inputs
from tradepanel.storage.datasets import write_dataset


def write_source_as_tariff_lines(data_dir: str, source: str, output_dir: Path) -> str:
    """Return a data directory whose tariff lines are the source's records, parsed in plain Python."""
    if source == "lines":
        return data_dir
    parse_records = (
        plain_python.file_records if source == "files" else plain_python.archive_records
    )
    records = parse_records(
        pq.read_table(f"{data_dir}/tariff_{source}.parquet").to_pylist()
    )
    columns = ["file_path", *TARIFF_FIELDS]
    lines = [
        dict(zip(columns, record[-len(columns) :], strict=True)) for record in records
    ]
    output_dir.mkdir()
    for input_path in Path(data_dir).iterdir():
        if input_path.stem == "tariff_lines":
            pq.write_table(
                pa.Table.from_pylist(lines, pq.read_schema(input_path)),
                output_dir / input_path.name,
            )
        else:
            (output_dir / input_path.name).symlink_to(input_path)
    return str(output_dir)


def test_full_build_validates_all_inputs_before_writing(spark, odd_dir, tmp_path):
    (tmp_path / "wrong.csv").write_text("hs92\n010110\n")
    with pytest.raises(ValueError, match="hs12"):
        build_all(
            Inputs(spark, odd_dir, hs_concordance=tmp_path / "wrong.csv"),
            tmp_path / "out",
        )
    assert not (tmp_path / "out").exists()
