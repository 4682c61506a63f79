"""Uploads in the landing area: resolve archives to their inner payload.

The landing table has the layout of Spark's ``binaryFile`` source (``path,
modificationTime, length, content``), so a live folder can be read with
``spark.read.format("binaryFile")`` and fed to the same code.

Plain files never leave the JVM: their payload is ``content`` and their hash
is ``sha2``. Only zip and gzip rows go through a Python task
(``mapInPandas``), which opens the archive with the standard library and
returns one row per upload, failures included.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.paths import base_name, file_ext

UNPACKED_SCHEMA = (
    "file string, inner_name string, filetype string, status string, content_hash string, payload binary"
)

_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context)."""
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    zpath = os.path.join(tempfile.mkdtemp(prefix="waymark-pkg-"), "waymark.zip")
    with zipfile.ZipFile(zpath, "w") as z:
        for dirpath, _, names in os.walk(pkg_dir):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(dirpath, n)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(id(sc))


def _ext_of(name):
    if name is None:
        return None
    base = name.rsplit("/", 1)[-1]
    return base.rsplit(".", 1)[-1].lower() if "." in base else None


def _gzip_inner_name(data: bytes):
    """The FNAME field of a gzip member header, or None when none is stored."""
    if len(data) < 10 or data[0:2] != b"\x1f\x8b":
        raise ValueError("not gzip")
    flags = data[3]
    pos = 10
    if flags & 0x04:  # FEXTRA
        xlen = int.from_bytes(data[pos:pos + 2], "little")
        pos += 2 + xlen
    if not flags & 0x08:  # FNAME
        return None
    end = data.index(b"\x00", pos)
    return data[pos:end].decode("latin-1")


def unpack_one(path: str, ext, content: bytes):
    """``(inner_name, filetype, status, hash, payload)`` for one zip or gzip upload."""
    import gzip
    import hashlib
    import io

    if ext == "zip":
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                names = z.namelist()
                if len(names) != 1 or names[0].endswith("/"):
                    return None, None, "members", None, None
                payload = z.read(names[0])
        except Exception:
            return None, None, "bad_archive", None, None
        inner = names[0]
    else:
        try:
            payload = gzip.decompress(content)
            inner = _gzip_inner_name(content)
        except Exception:
            return None, None, "bad_archive", None, None
        if inner is None or "." not in inner.rsplit("/", 1)[-1]:
            return inner, None, "no_inner_name", None, None
    return inner, _ext_of(inner), "ok", hashlib.sha256(payload).hexdigest(), payload


def _unpack_batches(batches, keep: bool):
    for pdf in batches:
        rows = [unpack_one(p, e, bytes(c) if c is not None else b"") for p, e, c in zip(pdf["file"], pdf["ext"], pdf["content"])]
        out = pd.DataFrame(rows, columns=["inner_name", "filetype", "status", "content_hash", "payload"])
        out.insert(0, "file", pdf["file"].values)
        if not keep:
            out["payload"] = None
        yield out


def unpack(landing: DataFrame, keep: bool = True) -> DataFrame:
    """One row per upload: ``file, inner_name, filetype, status, content_hash, payload``.

    ``payload`` is the decompressed bytes when ``status`` is ``ok``. Without ``keep`` those of archives are
    null, so that Python tasks return their hash alone.
    """
    ship_package(landing.sparkSession)
    src = landing.select(F.col("path").alias("file"), file_ext("path").alias("ext"), "length", "content")
    is_archive = F.coalesce(F.col("ext").isin("zip", "gz"), F.lit(False))
    plain = src.filter(~is_archive).select(
        "file",
        base_name("file").alias("inner_name"),
        F.when(F.col("length") > 0, F.col("ext")).alias("filetype"),
        F.when(F.col("length") > 0, F.lit("ok")).otherwise(F.lit("empty")).alias("status"),
        F.when(F.col("length") > 0, F.sha2("content", 256)).alias("content_hash"),
        F.when(F.col("length") > 0, F.col("content")).alias("payload"),
    )
    archives = src.filter(is_archive).select("file", "ext", "content").mapInPandas(
        partial(_unpack_batches, keep=keep), UNPACKED_SCHEMA
    )
    return plain.unionByName(archives)


def unpack_archives(landing: DataFrame) -> DataFrame:
    """The unpack result without payload bytes."""
    return unpack(landing, keep=False).drop("payload")


def payloads(landing: DataFrame, filetype: str, unpacked: DataFrame | None = None) -> DataFrame:
    """``file, payload`` of uploads that unpacked cleanly to the given inner type.

    Pass ``unpacked`` (the result of ``unpack``, typically staged) when
    several readers share one unpacking pass.
    """
    u = unpack(landing) if unpacked is None else unpacked
    return u.filter((F.col("status") == "ok") & (F.col("filetype") == filetype)).select("file", "payload")
