"""Arrow plumbing shared by the operators that read whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string

# Texts turned into Python objects at a time; bounds the memory of a worker.
SLICE = 500


def per_text(build: Callable[[], Callable[[str], tuple]], schema: str) -> Callable[[Column], Column]:
    """A column function applying ``build()`` to every text; NULL counts as an empty text.

    ``build`` runs once per task and returns the function of one text, whose
    tuple fills the fields of ``schema``.  The result is declared
    nondeterministic so that Spark never evaluates it twice in one plan.
    """
    fields = _parse_datatype_string(schema)
    assert isinstance(fields, StructType)
    arrow_type = to_arrow_type(fields)
    names = fields.names

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = build()
        for batch in batches:
            parts = []
            for start in range(0, max(len(batch), 1), SLICE):
                rows = [one(text or "") for text in batch.slice(start, SLICE).to_pylist()]
                columns = list(zip(*rows)) if rows else [()] * len(names)
                arrays = [pa.array(values, arrow_type.field(k).type) for k, values in enumerate(columns)]
                parts.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
            yield pa.concat_arrays(parts)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, fields).asNondeterministic()


def with_fields(df: DataFrame, result: Column, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``df`` followed by the fields of the struct column ``result``."""
    return df.select(*keep, result.alias("_result")).select(*keep, "_result.*")


def map_slices(df: DataFrame, build: Callable[[], Callable[[pa.RecordBatch], Iterator[dict]]], schema: str) -> DataFrame:
    """``df.mapInArrow`` over slices of ``SLICE`` rows, so that large outputs leave a worker piece by piece.

    ``build`` runs once per task and returns a function from a slice to an
    iterator of output columns by name.
    """
    fields = _parse_datatype_string(schema)
    arrow_schema = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = build()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                for columns in one(batch.slice(start, SLICE)):
                    arrays = [pa.array(columns[f.name], f.type) for f in arrow_schema]
                    yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(run, fields)
