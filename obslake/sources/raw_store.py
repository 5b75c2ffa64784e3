"""The raw layer: immutable response bodies, stored as received and partitioned by UTC fetch date."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    trim,
    try_to_timestamp,
    unix_micros,
    url_decode,
    xxhash64,
)

from obslake.functions.instants import MICROS, utc_date
from obslake.functions.text import object_key
from obslake.operators.joins import anti_join
from obslake.schemas import ENVELOPE_SCHEMA
from obslake.session import get_shuffle_partitions, clone_session
from obslake.sources import files
from obslake.sources.parquet import (
    rebalance_by,
    bind_to_session,
    create_empty_df,
    partitioned_writer,
)

# Deduplication key for envelopes. Matching bodies or object keys do not imply a duplicate.
IDENTITY_COLUMNS = ["document_id", "run_id", "location_id", "fetched_at"]

_PARTITION_COLUMNS = ["year", "month", "day"]
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_RECURSIVE_JSON_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}
_ENVELOPE_READ_OPTIONS = _RECURSIVE_JSON_OPTIONS | {
    "pathGlobFilter": "*.{json,json.gz}"
}
_ENVELOPE_PARTITION_PREFIX = "year="
_DOCUMENT_NAME_PATTERN = r"(?s)^(.*?)(?:_(\d{8}_\d{6})(?:(\.\d{6})_(-?\d+))?)?\.json$"
# File systems limit file names to 255 bytes.
_MAX_SLUG_LENGTH = 48

# Unlike the text source, binaryFile does not copy the Hadoop configuration for every file.
_BINARY_FILE_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    **_RECURSIVE_JSON_OPTIONS,
}


def read_document_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a one-file-per-payload history as (document_id, location_name, fetched_at, body).

    Metadata is parsed from file names like <slug>_<YYYYMMDD_HHMMSS>[.<microseconds>_<document_id>].json. The id falls
    back to a hash of the path, and the timestamp to the file's modification time. Spark skips zero-byte files.
    """
    return bind_to_session(
        spark,
        _parse_document_files(
            _create_small_files_session(spark).read.load(
                list(paths), **_BINARY_FILE_OPTIONS
            )
        ),
    )


@dataclass(frozen=True)
class RawStore:
    """Stores envelopes in multi-record JSON Lines files, partitioned by year=/month=/day=.

    Any other JSON files under the same path are read as one document each, so an existing one-file-per-payload
    history can be read in place.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the full history from both layouts as envelopes."""
        names = [
            name
            for name in files.list_names(self.spark, self.path)
            if not name.startswith(("_", "."))
        ]
        envelope_paths = [
            f"{self.path}/{name}"
            for name in names
            if name.startswith(_ENVELOPE_PARTITION_PREFIX)
        ]
        document_paths = [
            f"{self.path}/{name}"
            for name in names
            if not name.startswith(_ENVELOPE_PARTITION_PREFIX)
        ]
        envelopes_df = self._read_envelopes(envelope_paths)
        return (
            envelopes_df.unionByName(
                _to_envelopes(read_document_files(self.spark, *document_paths))
            )
            if document_paths
            else envelopes_df
        )

    def read_stream(self) -> DataFrame:
        """Stream the same records as `read`, adding a `layout` column: 'envelope' or 'file'.

        A stream reads each file once, so producers must give a document its .json name only after it is fully written.
        """
        # By default Spark would ignore files that are copied in with a modification time of over a week ago.
        age_options = {"maxFileAge": "36500d"}
        envelope_stream = self.spark.readStream.options(
            **_TIMESTAMP_OPTIONS, **_ENVELOPE_READ_OPTIONS, **age_options
        )
        envelope_stream = envelope_stream.json(
            f"{self.path}/{_ENVELOPE_PARTITION_PREFIX}*", ENVELOPE_SCHEMA
        )
        file_stream = _create_small_files_session(self.spark).readStream.load(
            f"{self.path}/{_non_envelope_glob()}", **_BINARY_FILE_OPTIONS, **age_options
        )
        document_stream = _to_envelopes(_parse_document_files(file_stream)).withColumn(
            "layout", lit("file")
        )
        return envelope_stream.withColumn("layout", lit("envelope")).unionByName(
            document_stream
        )

    def read_dates_of(self, payloads_df: DataFrame) -> DataFrame:
        """Read the envelope partitions that match the fetch dates in `payloads_df`."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, ENVELOPE_SCHEMA)
        dates = (
            _with_partition_columns(payloads_df)
            .select(*_PARTITION_COLUMNS)
            .distinct()
            .collect()
        )
        partition_paths = [
            f"{self.path}/year={year}/month={month}/day={day}"
            for year, month, day in dates
        ]
        return self._read_envelopes(
            [path for path in partition_paths if files.exists(self.spark, path)]
        )

    def land(self, payloads_df: DataFrame, *, compressed: bool = False) -> None:
        """Append the fetches or documents that are not already stored, in a few evenly sized files per date.

        Set `compressed` to gzip the output, which suits large backfills. A store may mix gzipped and plain files.
        """
        existing_keys_df = self.read_dates_of(payloads_df).select(*IDENTITY_COLUMNS)
        new_df = anti_join(
            _with_identity_columns(payloads_df), existing_keys_df
        ).withColumn("date", utc_date("fetched_at"))
        self.append(
            rebalance_by(new_df, "date", spread_by=IDENTITY_COLUMNS),
            compressed=compressed,
        )

    def append(self, payloads_df: DataFrame, *, compressed: bool = False) -> None:
        """Like `land`, but skip the duplicate check and shuffle. The input must be new and already clustered by date."""
        envelopes_df = _with_partition_columns(_to_envelopes(payloads_df))
        writer = (
            partitioned_writer(envelopes_df, *_PARTITION_COLUMNS)
            .options(**_TIMESTAMP_OPTIONS)
            .mode("append")
        )
        writer.json(self.path, compression="gzip" if compressed else None)

    def land_as_files(self, documents_df: DataFrame) -> None:
        """Write each document's body to a separate file under YYYY/MM/DD, for readers that need that layout.

        Each file is written atomically, and existing files are skipped. The executors write through PyArrow,
        which must be able to access the store's file system.
        """
        root_uri = files.qualify_path(self.spark, self.path)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, base_path = FileSystem.from_uri(quote(root_uri, safe=":/@"))
            create_dir = cache(file_system.create_dir)
            for batch in batches:
                for key, body in zip(
                    batch["key"].to_pylist(), batch["body"].to_pylist()
                ):
                    parent_dir = f"{base_path}/{key.rpartition('/')[0]}"
                    path = f"{base_path}/{key}"
                    if not file_system.get_file_info(path).is_file:
                        create_dir(parent_dir)
                        with file_system.open_output_stream(
                            temp_path := f"{parent_dir}/.{uuid.uuid4().hex}"
                        ) as stream:
                            stream.write((body or "").encode())
                        file_system.move(temp_path, path)
                yield batch.select(["key"])

        sanitized_name = substring(
            regexp_replace("location_name", r"[^\p{L}\p{N}]", " "), 1, _MAX_SLUG_LENGTH
        )
        # A blank or padded location would produce a file name with a leading underscore, which Spark treats as hidden.
        key = object_key(
            coalesce(nullif(trim(sanitized_name), lit("")), lit("unnamed")),
            "fetched_at",
        )
        suffix = format_string(
            ".%06d_%d.json", pmod(unix_micros("fetched_at"), lit(MICROS)), "document_id"
        )
        keyed_df = documents_df.select(
            replace(key, lit(".json"), suffix).alias("key"), "body"
        )
        # Documents from one period often share an input split, so repartition to keep one task from writing every file.
        keyed_df.repartition(get_shuffle_partitions(self.spark), "key").mapInArrow(
            write_partition, "key string"
        ).count()

    def _read_envelopes(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, ENVELOPE_SCHEMA)
        return (
            self.spark.read.schema(ENVELOPE_SCHEMA)
            .options(**_TIMESTAMP_OPTIONS, **_ENVELOPE_READ_OPTIONS)
            .json(paths)
        )


def _create_small_files_session(spark: SparkSession) -> SparkSession:
    """Create a session tuned for small files. Spark defaults to one listing task per file and one read task per 32."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "64k",
        # For tiny files, block location lookups and file status caching cost more than they save.
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
    }
    return clone_session(spark, settings)


def _parse_document_files(files_df: DataFrame) -> DataFrame:
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    slug, date_time, fraction, document_id = (
        regexp_extract(file_name, _DOCUMENT_NAME_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    parsed_timestamp = try_to_timestamp(
        concat(date_time, fraction, lit("Z")), lit("yyyyMMdd_HHmmss[.SSSSSS]X")
    )
    return files_df.select(
        coalesce(document_id.try_cast("bigint"), xxhash64("_metadata.file_path")).alias(
            "document_id"
        ),
        slug.alias("location_name"),
        coalesce(parsed_timestamp, "_metadata.file_modification_time").alias(
            "fetched_at"
        ),
        col("content").cast("string").alias("body"),
    )


def _non_envelope_glob() -> str:
    """Build a glob for non-hidden names that diverge from the envelope partition prefix or end partway through it."""
    prefixes = [
        _ENVELOPE_PARTITION_PREFIX[:length]
        for length in range(1, len(_ENVELOPE_PARTITION_PREFIX))
    ]
    mismatch_patterns = [
        f"{prefix}[!{_ENVELOPE_PARTITION_PREFIX[len(prefix)]}]*" for prefix in prefixes
    ]
    return (
        "{"
        + ",".join(
            [f"[!._{_ENVELOPE_PARTITION_PREFIX[0]}]*", *mismatch_patterns, *prefixes]
        )
        + "}"
    )


def _with_identity_columns(payloads_df: DataFrame) -> DataFrame:
    missing_columns = [
        name for name in IDENTITY_COLUMNS if name not in payloads_df.columns
    ]
    return payloads_df.selectExpr(
        "*", *(f"bigint(NULL) AS {name}" for name in missing_columns)
    )


def _to_envelopes(payloads_df: DataFrame) -> DataFrame:
    keyed_df = _with_identity_columns(payloads_df).withColumn(
        "object_key", object_key("location_name", "fetched_at")
    )
    return keyed_df.select(*ENVELOPE_SCHEMA.names)


def _with_partition_columns(envelopes_df: DataFrame) -> DataFrame:
    date = utc_date("fetched_at").cast("string")
    return envelopes_df.withColumns(
        {
            "year": date.substr(1, 4),
            "month": date.substr(6, 2),
            "day": date.substr(9, 2),
        }
    )
