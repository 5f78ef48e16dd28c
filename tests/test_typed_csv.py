import os
import tempfile

import pytest

from centrik.sources.connections import INT_FIELDS, RATE_FIELDS, RECORD_SCHEMA, STRING_FIELDS
from centrik.sources.typed_csv import positional_schema, read_typed_csv


def test_positional_schema_matches_the_record_layout():
    schema = positional_schema({"string": STRING_FIELDS, "int": INT_FIELDS, "float": RATE_FIELDS})
    assert schema == RECORD_SCHEMA


def test_reads_headerless_rows_with_declared_types(spark):
    folder = tempfile.mkdtemp(prefix="centrik-csv-")
    with open(os.path.join(folder, "part-00000"), "w") as fh:
        fh.write("5.1,3.5,1.4,0.2,1.0\n4.9,3.0,1.4,0.2,0.0\n")
    df = read_typed_csv(spark, folder, {"float": [1, 2, 3, 4, 5]})
    rows = df.collect()
    assert df.columns == ["x1", "x2", "x3", "x4", "x5"] and len(rows) == 2
    assert rows[0]["x5"] == 1.0


def test_rejects_gaps_in_positions():
    with pytest.raises(ValueError):
        positional_schema({"int": [1, 3]})
