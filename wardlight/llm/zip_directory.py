"""Locate ZIP file members using only range reads, following PKWARE's APPNOTE specification."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
CHUNK_BYTES = 4 * 1024 * 1024


class _RecordFormat(NamedTuple):
    """A ZIP record type, defined by its signature and the struct format of the fields to read."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ValueError("the ZIP directory is damaged")
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple:
        return self.fields(read_range(file, offset, self.size))


_END = _RecordFormat(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _RecordFormat(b"PK\x06\x06", "<40xQQ")
_DIRECTORY_ENTRY = _RecordFormat(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<26xHH")

_MAX_COMMENT = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_TAG = 1
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800


class Member(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    crc: int
    stored_size: int
    header_offset: int


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly `length` bytes at `offset`, raising ValueError on a short read."""
    if len(data := file.read_at(length, offset)) != length:
        raise ValueError(f"the archive ends before byte {offset + length}")
    return data


def read_directory(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members of a ZIP or ZIP64 file; raise ValueError if it is corrupt or encrypted."""
    size, offset = _locate_central_directory(file)
    directory, pos = read_range(file, offset, size), 0
    while pos < size:
        entry = _DIRECTORY_ENTRY.fields(directory, pos)
        (
            flags,
            method,
            crc,
            stored_size,
            file_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = entry
        pos += _DIRECTORY_ENTRY.size
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        zip64_values = _parse_zip64_extra(
            directory[pos + name_len : pos + name_len + extra_len]
        )
        _, stored_size, header_offset = (
            next(zip64_values, n) if n == _ZIP64_SENTINEL else n
            for n in (file_size, stored_size, header_offset)
        )
        yield Member(name, method, crc, stored_size, header_offset)
        pos += name_len + extra_len + comment_len


def get_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of the member's data.

    Reads the local header, because its length is not recorded in the central directory.
    """
    name_len, extra_len = _LOCAL_HEADER.read(file, member.header_offset)
    return member.header_offset + _LOCAL_HEADER.size + name_len + extra_len


def read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a stored or deflated member's content in bounded chunks, then verify its CRC."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(f"{member.name} uses compression method {member.method}")
    data_offset = get_data_offset(file, member)
    chunks = (
        read_range(file, data_offset + pos, min(CHUNK_BYTES, member.stored_size - pos))
        for pos in range(0, member.stored_size, CHUNK_BYTES)
    )
    crc = 0
    for chunk in (
        inflate(chunks, -zlib.MAX_WBITS) if member.method == DEFLATED else chunks
    ):
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"{member.name} fails its checksum")


def inflate(chunks: Iterator[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams into bounded chunks."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(wbits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk, CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset from the ZIP or ZIP64 end record."""
    length = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT)
    tail = read_range(file, file.size() - length, length)
    pos = length - _END.size + 1
    # The signature may also appear in the comment, so require the record's comment to end at EOF.
    while (
        pos > 0
        and (pos := tail.rfind(_END.signature, 0, pos + len(_END.signature) - 1)) >= 0
    ):
        size, offset, comment_len = _END.fields(tail, pos)
        if pos + _END.size + comment_len != length:
            continue
        locator_pos = pos - _ZIP64_LOCATOR.size
        if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, locator_pos):
            return _ZIP64_END.read(file, *_ZIP64_LOCATOR.fields(tail, locator_pos))
        return size, offset
    raise ValueError("no ZIP directory was found")


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_TAG:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]
