"""Write, list and read tables with many small partitions, such as one per station and month.

On a mounted filesystem, Hadoop without its native library forks a process for every file and directory it creates, and
the Spark driver then commits each one sequentially. That overhead far exceeds the cost of writing one station-month.
Here Spark still shuffles and sorts the rows, but each task writes its own partitions with Arrow, in Hive-style layout.

Spark's reader likewise tracks every file on the driver, and takes longer to open a small file than to read it. For full
table scans, the files are therefore listed on the executors and distributed across tasks that read them with Arrow.
"""

import os
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.filesystem import Location, supports_unicode_filenames
from airledger.operators.skew import BLOCKS_PER_TASK, repartition_for_parallelism
from airledger.schemas import nullable_schema
from airledger.scratch import MaterializedResult, materialize_with_count
from airledger.sources.folders import TEMP_FILE_SUFFIX, resolve_shared_filesystem
from airledger.sources.frames import empty_dataframe
from airledger.sources.listing import list_files

# Characters that Spark percent-encodes in partition directory names.
PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Files this small don't benefit from dictionary encoding or an embedded Arrow schema. Checksums are stored per page.
PARQUET_WRITE_OPTIONS = {
    "compression": "snappy",
    "use_dictionary": False,
    "store_schema": False,
    "write_page_checksum": True,
}
# For writes that must go through Spark: skip Hadoop's .crc sidecar files, each of which would fork another process.
DISABLE_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# A read task flushes its buffered rows to Spark once it has at least this many.
BATCH_ROWS = 50_000


def tasks_can_write(table: Location) -> bool:
    """Return whether the table is on a mounted filesystem where Spark and Arrow encode file names the same way."""
    return table.qualified().startswith("file:") and supports_unicode_filenames(
        table.spark
    )


def write_partitions(
    rows: DataFrame,
    table: Location,
    partition_by: Sequence[str],
    packed: Sequence[str] = (),
) -> None:
    """Append one file to each table partition in `rows`. A partition's rows must be contiguous within a single task.

    The `packed` columns are equal-length arrays, exploded to one row for each position at which none of them is null.
    """
    _write_partitions(
        rows, table, partition_by, vacant_only=False, packed=packed
    ).write.format("noop").mode("append").save()


def write_partitions_if_absent(
    rows: DataFrame, table: Location, partition_by: Sequence[str]
) -> MaterializedResult:
    """Like `write_partitions`, but skip partitions that already contain a data file and return their keys."""
    return materialize_with_count(
        _write_partitions(rows, table, partition_by, vacant_only=True)
    )


def read_partitions(
    table: Location, schema: StructType, partition_by: Sequence[str]
) -> DataFrame:
    """Read the columns in `schema` from all partitions. Files are listed eagerly into a scratch table."""
    root = table.qualified()
    read_schema = nullable_schema(**{field.name: field.dataType for field in schema})
    top_level_dirs = [
        f"{root}/{name}"
        for name in table.names()
        if name.startswith(f"{partition_by[0]}=")
    ]
    if not top_level_dirs:
        return empty_dataframe(table.spark, read_schema)
    path = F.concat_ws("/", F.substring_index("folder", "/", -1), "file_name")
    is_data_file = path.rlike(
        "^"
        + "".join(f"{re.escape(key)}=[^/]+/" for key in partition_by)
        + r"[^._/][^/]*\z"
    )
    files = list_files(table.spark, top_level_dirs, recursive=True).where(
        is_data_file & (F.col("size_bytes") > 0)
    )
    arrow_schema = to_arrow_schema(read_schema)
    data_columns = [name for name in arrow_schema.names if name not in partition_by]

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = resolve_shared_filesystem(root)[1]
        tables_by_path = {}
        n_rows = 0
        for rel_path in (
            rel_path for batch in batches for rel_path in batch["path"].to_pylist()
        ):
            tables_by_path[rel_path] = _read_parquet_file(
                f"{folder}/{rel_path}", data_columns
            )
            if (n_rows := n_rows + len(tables_by_path[rel_path])) >= BATCH_ROWS:
                yield from _add_partition_columns(
                    tables_by_path, arrow_schema, partition_by
                )
                tables_by_path, n_rows = {}, 0
        if tables_by_path:
            yield from _add_partition_columns(
                tables_by_path, arrow_schema, partition_by
            )

    return repartition_for_parallelism(
        files.select(path.alias("path")), "path"
    ).mapInArrow(read_files, read_schema)


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition discovery parallelism. By default Spark runs one task per directory, up to 10,000."""
    original_parallelism = spark.conf.get(LISTING_PARALLELISM_CONF)
    spark.conf.set(
        LISTING_PARALLELISM_CONF,
        min(
            int(original_parallelism),
            BLOCKS_PER_TASK * spark.sparkContext.defaultParallelism,
        ),
    )
    try:
        yield
    finally:
        spark.conf.set(LISTING_PARALLELISM_CONF, original_parallelism)


def _write_partitions(
    rows: DataFrame,
    table: Location,
    partition_by: Sequence[str],
    vacant_only: bool,
    packed: Sequence[str] = (),
) -> DataFrame:
    """Return a lazy DataFrame of skipped partition keys. Evaluating it writes all other partitions as a side effect.

    Each file is written atomically, under a name derived from the write id and the partition values, so failed or
    retried tasks are safe.
    """
    table.make_folder()
    table_uri = table.qualified()
    keys = list(partition_by)
    write_id = uuid.uuid4().hex

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = resolve_shared_filesystem(table_uri)[1]
        skipped = []
        batches = (
            (_explode_packed_columns(batch, packed) for batch in batches)
            if packed
            else batches
        )
        for values, group in groupby(_split_by_partition(batches, keys), itemgetter(0)):
            folder = "/".join([root, *map(_format_partition_dir, keys, values)])
            name = f"part-{write_id}-{zlib.crc32(repr(values).encode()):08x}.snappy.parquet"
            os.makedirs(folder, exist_ok=True)
            if vacant_only and any(
                entry != name and not entry.startswith((".", "_"))
                for entry in os.listdir(folder)
            ):
                skipped.append(dict(zip(keys, values, strict=True)))
            else:
                _write_file_atomically(folder, name, map(itemgetter(1), group))
        if skipped:
            yield pa.RecordBatch.from_pylist(skipped)

    # Pass string keys as binary, since Spark strings are not guaranteed to be valid UTF-8.
    key_types = {key: rows.schema[key].dataType.simpleString() for key in keys}
    encoded = rows.withColumns(
        {
            key: F.col(key).cast("binary" if key_types[key] == "string" else "long")
            for key in keys
        }
    )
    return encoded.mapInArrow(write_files, encoded.select(*keys).schema).select(
        *[F.col(key).cast(key_types[key]) for key in keys]
    )


def _explode_packed_columns(
    batch: pa.RecordBatch, packed: Sequence[str]
) -> pa.RecordBatch:
    flattened = {name: batch[name].flatten() for name in packed}
    valid_mask = np.all(
        [
            values.is_valid().to_numpy(zero_copy_only=False)
            for values in flattened.values()
        ],
        axis=0,
    )
    parent_indices = np.repeat(np.arange(len(batch)), batch[packed[0]].value_lengths())[
        valid_mask
    ]
    return pa.record_batch(
        {
            name: (
                flattened[name].filter(valid_mask)
                if name in flattened
                else batch[name].take(parent_indices)
            )
            for name in batch.schema.names
        }
    )


def _split_by_partition(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield (partition values, data columns) for each run of consecutive rows with equal `keys` in a batch."""
    for batch in filter(len, batches):
        key_changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        starts = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
        partition_values = zip(
            *[batch[key].take(starts).to_pylist() for key in keys], strict=True
        )
        data = batch.select([name for name in batch.schema.names if name not in keys])
        for values, (start, end) in zip(
            partition_values, pairwise([*starts.tolist(), len(batch)]), strict=True
        ):
            yield values, data.slice(start, end - start)


def _format_partition_dir(column: str, value: bytes | int) -> str:
    text = value.decode(errors="replace") if isinstance(value, bytes) else str(value)
    escaped = re.sub(
        PARTITION_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", text
    )
    return f"{column}={escaped or HIVE_DEFAULT_PARTITION}"


def _parse_partition_value(name: str) -> str | None:
    text = name.partition("=")[2]
    return (
        None
        if text == HIVE_DEFAULT_PARTITION
        else re.sub("%([0-9A-Fa-f]{2})", lambda match: chr(int(match[1], 16)), text)
    )


def _read_parquet_file(path: str, columns: list[str]) -> pa.Table:
    with open(path, "rb") as file:
        content = pa.BufferReader(file.read())
    return pq.ParquetFile(content, page_checksum_verification=True).read(
        columns, use_threads=False
    )


def _add_partition_columns(
    tables_by_path: dict[str, pa.Table], schema: pa.Schema, keys: Sequence[str]
) -> list[pa.RecordBatch]:
    """Concatenate files and add partition columns parsed from their relative paths. As in Spark, missing columns are null."""
    data_schema = pa.schema([field for field in schema if field.name not in keys])
    combined = pa.concat_tables(
        [data_schema.empty_table(), *tables_by_path.values()],
        promote_options="permissive",
    ).combine_chunks()
    columns = dict(zip(combined.column_names, combined.columns, strict=True))
    file_indices = np.repeat(
        np.arange(len(tables_by_path)),
        [len(table) for table in tables_by_path.values()],
    )
    for depth, key in enumerate(keys):
        if key in schema.names:
            values = pa.array(
                [
                    _parse_partition_value(path.split("/")[depth])
                    for path in tables_by_path
                ],
                pa.string(),
            )
            columns[key] = values.cast(schema.field(key).type).take(file_indices)
    return pa.table(columns, schema=schema).to_batches()


def _write_file_atomically(
    folder: str, name: str, batches: Iterator[pa.RecordBatch]
) -> None:
    temp_path = f"{folder}/.{uuid.uuid4().hex}{TEMP_FILE_SUFFIX}"
    first_batch = next(batches)
    with pa.output_stream(temp_path, None, 1 << 16) as file, pq.ParquetWriter(
        file, first_batch.schema, **PARQUET_WRITE_OPTIONS
    ) as writer:
        writer.write_batch(first_batch)
        for batch in batches:
            writer.write_batch(batch)
    os.replace(temp_path, f"{folder}/{name}")
