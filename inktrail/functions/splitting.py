"""Split event files into records, preserving each record's exact source text.

Spark's JSON functions are lossy: they round long numbers, replace unpaired surrogates and reject
long keys. The audit table must store the raw input, so this step runs the standard library's JSON
decoder over Arrow batches. All downstream steps use column expressions.
"""

import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from inktrail.functions.text import WHITE_SPACE
from inktrail.session import limit_arrow_batch_size

OK = "ok"
EMPTY = "empty"
INVALID = "invalid_json"
SCALAR = "not_object_or_array"
TOO_DEEP = "too_deep"

# Decoded records use over 10x the memory of their source text, in each concurrent task.
_CHARS_PER_BATCH = 2**19

_ARRAY_START = re.compile(r"\[[ \t\n\r]*(\]\Z)?")
_NEXT_ELEMENT = re.compile(r"[ \t\n\r]*(?:,[ \t\n\r]*|(\]\Z))")


def split_files(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split `file_text` into one row per record, or one placeholder row if a file has no records.

    Text is trimmed in Python because Spark scans the whole string to trim trailing characters
    other than spaces.

    Each row keeps the file's other columns and adds the file's `status` and `opens_file`, which
    flags its first row. Records have `source_pos`, `n_keys` and `raw_json`. For each top-level key
    in `keys`, `texts` holds the value as a string and `quoted` flags whether it was a JSON string.
    For a file with status `TOO_DEEP`, `raw_json` holds the entire file text.
    """

    def iter_elements(
        text: str, decoder: json.JSONDecoder
    ) -> Iterator[tuple[object, str]]:
        if not (delimiter := _ARRAY_START.match(text)):
            yield decoder.decode(text), text
        while delimiter and not delimiter[1]:
            value, end = decoder.raw_decode(text, delimiter.end())
            yield value, text[delimiter.end() : end]
            if not (delimiter := _NEXT_ELEMENT.match(text, end)):
                raise ValueError(
                    "Expected a comma, or the end of both the array and the text"
                )

    def parse_file(text: str, decoder: json.JSONDecoder) -> tuple[str, list[tuple]]:
        try:
            elements = enumerate(iter_elements(text, decoder))
            records = [
                (pos, value, raw)
                for pos, (value, raw) in elements
                if type(value) is dict
            ]
        except ValueError:
            return INVALID if text else EMPTY, []
        except RecursionError:
            return TOO_DEEP if text[-1] in "]}" else INVALID, []
        return OK if text[0] in "[{" else SCALAR, records

    def serialize_value(value: object) -> bytes | None:
        if isinstance(value, bool | list | dict):
            try:
                value = json.dumps(value, default=bytes.decode)
            except RecursionError:
                value = TOO_DEEP
        return (
            value.encode(errors="backslashreplace") if isinstance(value, str) else value
        )

    def to_string_array(values: list) -> pa.Array:
        try:
            return pa.array(values, pa.string())
        except (pa.ArrowException, UnicodeError):
            return pa.array(map(serialize_value, values), pa.string())

    def build_batch(file_metadata: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        file_indices, statuses, first_row_flags, positions, records, raw_texts = zip(
            *rows
        )
        columns = [[record.get(key) for record in records] for key in keys]
        quoted = [
            pa.array([type(value) is str for value in col], pa.bool_())
            for col in columns
        ]
        record_columns = {
            "status": pa.array(statuses),
            "opens_file": pa.array(first_row_flags),
            "source_pos": pa.array(positions, pa.int32()),
            "n_keys": pa.array(map(len, records), pa.int32()),
            "raw_json": pa.array(raw_texts, pa.string()),
            "texts": pa.StructArray.from_arrays(
                list(map(to_string_array, columns)), keys
            ),
            "quoted": pa.StructArray.from_arrays(quoted, keys),
        }
        metadata = file_metadata.take(list(file_indices))
        return pa.record_batch(
            dict(zip(metadata.schema.names, metadata.columns)) | record_columns
        )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Keep numeric literals verbatim as bytes. `int` rejects NaN and Infinity.
        decoder = json.JSONDecoder(
            parse_int=str.encode, parse_float=str.encode, parse_constant=int
        )
        for batch in batches:
            rows, buffered_chars = [], 0
            for file_index, file_text in enumerate(batch["file_text"]):
                text = file_text.as_py().strip(WHITE_SPACE)
                status, records = parse_file(text, decoder)
                entries = enumerate(
                    records or [(None, {}, text if status == TOO_DEEP else None)]
                )
                rows += [
                    (file_index, status, index == 0, *entry) for index, entry in entries
                ]
                buffered_chars += len(text)
                if buffered_chars >= _CHARS_PER_BATCH or file_index == len(batch) - 1:
                    yield build_batch(batch.drop_columns("file_text"), rows)
                    rows, buffered_chars = [], 0

    texts_ddl = ", ".join(f"`{key}`: string" for key in keys)
    quoted_ddl = ", ".join(f"`{key}`: boolean" for key in keys)
    record_schema = StructType.fromDDL(
        "status string, opens_file boolean, source_pos int, n_keys int, raw_json string, "
        f"texts struct<{texts_ddl}>, quoted struct<{quoted_ddl}>"
    )
    limit_arrow_batch_size(files.sparkSession)
    return files.mapInArrow(
        split_partition, StructType([*files.drop("file_text").schema, *record_schema])
    )
