"""Read and write WACZ web archives: ZIP files containing WARC members and CDXJ indexes.

WARC members are stored without ZIP compression, so a record's offset in the ZIP file is its
member's offset plus the offset listed in the index. The reader uses range reads for directories,
indexes and records, and never extracts an archive. Tasks access files through PyArrow file systems.
"""

import hashlib
import json
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm import warc_records, zip_directory
from wardlight.llm.bloom import build_duplicate_filter
from wardlight.llm.groups import with_group_representative
from wardlight.support.files import qualify_path
from wardlight.support.scratch import materialize, drop_scratch_tables
from wardlight.support.sizing import get_shuffle_partitions
from wardlight.support.skew import lookup_join

UNKNOWN_URL = "about:blank"
MAX_RECORDS_PER_ARCHIVE = 200_000
RANGE_BYTES = 4 * 1024 * 1024
BATCH_BYTES = 8 * 1024 * 1024

_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_REVISIT_MIME = "warc/revisit"
_INDEX_NAME = re.compile(r"\.cdxj?(\.gz)?$")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")

_INDEX_SCHEMA = (
    "archive string, offset long, length long, digest string, is_revisit boolean"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)
_INDEX_TYPES = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
_RECORD_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1024**3,
    compression_level: int = 1,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row and return `archive` and `n_records`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: all rows with the smallest
    id are written as responses and the rest as revisit records. Null HTML becomes an empty payload,
    a null URL becomes `about:blank`, and spaces and control characters in URLs are percent-encoded.
    Only pages that a Bloom filter flags as duplicate candidates are shuffled.

    Each task attempt writes uniquely named files. The result is materialized and lists only files
    from successful attempts, so orphaned files from a lost executor are never read.
    """
    output_path = qualify_path(pages.sparkSession, output_dir)
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    normalized = pages.select(
        F.struct(
            F.col("page_id").isNull().alias("is_unnamed"),
            F.col("page_id").cast("long").alias("id"),
            F.coalesce(F.nullif("url", F.lit("")), F.lit(UNKNOWN_URL)).alias("url"),
        ).alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    payload = F.col("payload")
    is_candidate = build_duplicate_filter(normalized, payload)(payload) & (
        F.length(payload) >= min_revisit_bytes
    )
    candidates = materialize(
        normalized.filter(is_candidate).withColumn("digest", F.sha2(payload, 256))
    )
    original = F.when(~F.col("page.id").eqNullSafe(F.col("leader.id")), F.col("leader"))
    resolved = with_group_representative(candidates, "digest", "page").select(
        "page", "payload", original.alias("original")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _build_warc_records(batches, capture_time, compression_level)
        for first_record in records:
            archive = f"{output_path}/pages-{uuid.uuid4().hex}.wacz"
            n_records = _write_archive(
                archive, chain([first_record], records), archive_bytes
            )
            yield pa.record_batch({"archive": [archive], "n_records": [n_records]})

    output_pages = normalized.filter(~is_candidate).unionByName(
        resolved, allowMissingColumns=True
    )
    manifest = materialize(
        output_pages.mapInArrow(write_partition, "archive string, n_records long")
    )
    drop_scratch_tables(candidates)
    return manifest


def list_archives(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """List files in the given directories or globs as `archive` paths, without opening them."""
    files = spark.read.format("binaryFile").load(paths)
    return files.select(F.col("path").alias("archive"))


def read_indexes(archives: DataFrame) -> DataFrame:
    """Read each record's index entry: `archive`, `offset`, `length`, `digest` and `is_revisit`.

    Fails if an archive has no index or its WARC members use ZIP compression.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch[0].to_pylist())
        entries = chain.from_iterable(map(_read_index_entries, paths))
        return _to_record_batches(entries, _INDEX_SCHEMA, _INDEX_TYPES)

    n_partitions = get_shuffle_partitions(archives.sparkSession)
    return (
        archives.select("archive")
        .repartition(n_partitions)
        .mapInArrow(read_partition, _INDEX_SCHEMA)
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """Read all indexed records as `page_id`, `url`, `record_type`, `refers_to` and `payload`.

    A revisit's payload is read from the response with the same digest in any of the archives, or is
    null if there is no match. Ids are null for archives written by other tools. Records are
    partitioned by byte range, so one large archive gets the same parallelism as many small ones.
    """
    index = materialize(read_indexes(archives))
    location = F.struct("archive", "offset", "length")
    responses = index.filter("NOT is_revisit")
    sources = responses.groupBy("digest").agg(F.min(location).alias("source"))
    revisits = lookup_join(index.filter("is_revisit"), sources, "digest", "left")
    n_partitions = get_shuffle_partitions(archives.sparkSession)
    return (
        responses.unionByName(revisits, allowMissingColumns=True)
        .repartition(n_partitions, "archive", F.expr(f"offset div {RANGE_BYTES}"))
        .sortWithinPartitions("archive", "offset")
        .select("archive", "offset", "length", "source")
        .mapInArrow(_read_records, _RECORD_SCHEMA)
    )


def _resolve_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )


def _open_input_file(path: str) -> pa.NativeFile:
    file_system, fs_path = _resolve_file_system(path)
    return file_system.open_input_file(fs_path)


def _build_warc_records(
    batches: Iterator[pa.RecordBatch], capture_time: datetime, compression_level: int
) -> Iterator[tuple[bytes, str, dict]]:
    """Yield the WARC record, CDXJ index key and index fields for each page."""
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    for batch in batches:
        pages = batch["page"].to_pylist()
        originals = batch["original"].to_pylist()
        for page, original, payload_scalar in zip(pages, originals, batch["payload"]):
            payload = payload_scalar.as_py()
            url = _sanitize_url(page)
            digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
            headers = {
                "WARC-Type": "revisit" if original else "response",
                "WARC-Record-ID": _record_id(page, digest, date),
                "WARC-Date": date,
                "WARC-Target-URI": url,
                "WARC-Payload-Digest": digest,
                "WARC-Page-Number": page["id"],
            }
            if original:
                headers["WARC-Profile"] = warc_records.REVISIT_PROFILE
                headers["WARC-Refers-To"] = _record_id(original, digest, date)
                headers["WARC-Refers-To-Date"] = date
                headers["WARC-Refers-To-Target-URI"] = _sanitize_url(original)
                headers["WARC-Refers-To-Page-Number"] = original["id"]
            mime = _REVISIT_MIME if original else "text/html"
            entry = {"url": url, "mime": mime, "status": "200", "digest": digest}
            record = warc_records.format_record(headers, payload, compression_level)
            yield record, f"{_surt_key(url)} {timestamp}", entry


def _sanitize_url(page: dict) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), page["url"])


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['id']} {page['url']} {digest} {date}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _surt_key(url: str) -> str:
    """Return the SURT key (the URL with its host labels reversed) used to sort CDXJ lines."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"


def _write_archive(
    path: str, records: Iterator[tuple[bytes, str, dict]], max_bytes: int
) -> int:
    """Stream records into one archive up to its size or record limit; return the number written."""
    file_system, fs_path = _resolve_file_system(path)
    file_system.create_dir(posixpath.dirname(fs_path))
    index_lines, bytes_written = [], 0
    with (
        file_system.open_output_stream(fs_path, None, buffer_size=RANGE_BYTES) as file,
        zipfile.ZipFile(file, "w") as zip_file,
    ):
        with zip_file.open(_WARC_MEMBER, "w", force_zip64=True) as member:
            for record, key, entry in records:
                name = posixpath.basename(_WARC_MEMBER)
                entry.update(offset=bytes_written, length=len(record), filename=name)
                index_lines.append(f"{key} {json.dumps(entry)}\n")
                bytes_written += member.write(record)
                if (
                    bytes_written >= max_bytes
                    or len(index_lines) >= MAX_RECORDS_PER_ARCHIVE
                ):
                    break
        zip_file.writestr(_INDEX_MEMBER, "".join(sorted(index_lines)))
        resources = [
            {"path": info.filename, "bytes": info.file_size}
            for info in zip_file.filelist
        ]
        descriptor = {"profile": "data-package", "resources": resources}
        zip_file.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _read_index_entries(archive: str) -> Iterator[tuple]:
    with _open_input_file(archive) as file:
        members = list(zip_directory.read_directory(file))
        indexes = [member for member in members if _INDEX_NAME.search(member.name)]
        if not indexes:
            raise ValueError(f"{archive} holds no CDXJ index")
        warc_members = {
            posixpath.basename(member.name): (
                zip_directory.get_data_offset(file, member),
                member,
            )
            for member in members
            if ".warc" in member.name and member.method == zip_directory.STORED
        }
        for line in chain.from_iterable(
            _read_index_lines(file, index) for index in indexes
        ):
            entry = json.loads(line.split(b" ", 2)[2])
            data_offset, member = warc_members.get(
                posixpath.basename(entry["filename"]), (0, None)
            )
            offset, length = int(entry["offset"]), int(entry["length"])
            if member is None or offset + length > member.stored_size:
                raise ValueError(
                    f"{archive} has no stored member with the record {entry}"
                )
            is_revisit = entry.get("mime") == _REVISIT_MIME
            yield archive, data_offset + offset, length, entry.get("digest"), is_revisit


def _read_index_lines(
    file: pa.NativeFile, index: zip_directory.Member
) -> Iterator[bytes]:
    chunks = zip_directory.read_member(file, index)
    partial_line = b""
    if index.name.endswith(".gz"):
        chunks = zip_directory.inflate(chunks, warc_records.GZIP_WBITS)
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!meta ")
        )


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_cached = lru_cache(maxsize=32)(_open_input_file)

    def fetch_record(
        archive: str, offset: int, length: int
    ) -> tuple[dict[str, str], bytes]:
        return warc_records.parse_record(
            zip_directory.read_range(open_cached(archive), offset, length)
        )

    fetch_source = lru_cache(maxsize=16)(fetch_record)

    def read_row(archive: str, offset: int, length: int, source: dict | None) -> tuple:
        headers, payload = fetch_record(archive, offset, length)
        if headers["warc-type"] == "revisit":
            payload = source and fetch_source(**source)[1]
        page_id, refers_to = (
            headers.get(f"warc-{prefix}page-number") for prefix in ("", "refers-to-")
        )
        url = headers.get("warc-target-uri")
        return (
            page_id and int(page_id),
            url,
            headers["warc-type"],
            refers_to and int(refers_to),
            payload,
        )

    records = chain.from_iterable(
        map(read_row, *batch.to_pydict().values()) for batch in batches
    )
    return _to_record_batches(records, _RECORD_SCHEMA, _RECORD_TYPES)


def _to_record_batches(
    rows: Iterator[tuple], schema: str, types: list
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-limited Arrow batches, estimating row size from the last field."""
    column_names = [field.split()[0] for field in schema.split(",")]
    while True:
        batch, estimated_bytes = [], 0
        for row in rows:
            batch.append(row)
            estimated_bytes += 256 + (len(row[-1]) if isinstance(row[-1], bytes) else 0)
            if estimated_bytes >= BATCH_BYTES:
                break
        if not batch:
            return
        yield pa.record_batch(list(map(pa.array, zip(*batch), types)), column_names)
