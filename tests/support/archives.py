"""Helpers for building small on-disk archives and comparing results row by row."""

import shutil
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest


class Archive:
    """A directory of tables, each stored as a directory of Parquet files."""

    def __init__(self, folder, sample_dir=None):
        self.folder = Path(folder)
        self.sample = sample_dir
        self.dir = str(folder)

    @classmethod
    def build(cls, folder, sample_dir, keep_sample=True, **tables):
        """Build an archive from the given rows using the schemas in ``sample_dir``, including its rows by default."""
        archive = cls(folder, sample_dir)
        for name, rows in tables.items():
            archive.add(name, rows)
            if keep_sample:
                shutil.copyfile(
                    sample_dir / f"{name}.parquet",
                    archive.folder / f"{name}.parquet" / "sample.parquet",
                )
        return archive

    def add(self, name, rows):
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = pq.read_schema(self.sample / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )

    def rows(self, name):
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def frame(self, name):
        return pq.read_table(self.folder / f"{name}.parquet").to_pandas()

    def query(self, sql):
        with duckdb.connect() as connection:
            for path in self.folder.glob("*.parquet"):
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(path.stem)
            result = connection.sql(sql)
            return result.columns, result.fetchall()


def _to_python_value(value):
    return value.item() if isinstance(value, np.generic) else value


def _sort_key(row):
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        (True, 0) if value != value else (False, round(value, 4))
        for value in row
        if isinstance(value, float)
    ]


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert that both inputs contain the same rows in any order, allowing floats to differ by ``tolerance``."""
    if isinstance(expected, pd.DataFrame):
        expected = (
            expected.astype(object)
            .where(expected.notna(), None)
            .itertuples(index=False)
        )
    actual = actual.collect() if hasattr(actual, "collect") else actual
    actual, expected = (
        sorted((tuple(map(_to_python_value, row)) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(v, abs=tolerance, rel=1e-14, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def read_parquet_rows(folder):
    """Return the rows of all Parquet files under ``folder``."""
    return [
        row
        for file in sorted(Path(folder).rglob("*.parquet"))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def get_query_plan(df, mode="simple"):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
