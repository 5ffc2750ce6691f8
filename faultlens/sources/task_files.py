"""File access from Python workers, which can use Arrow's file systems but not Hadoop's."""

from urllib.parse import quote, urlsplit

from pyarrow import fs

# Maps each Hadoop URI scheme that Arrow supports to the equivalent Arrow scheme.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def has_arrow_scheme(uri: str) -> bool:
    return urlsplit(uri).scheme in ARROW_SCHEMES


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and a path within it.

    Unlike standard URIs, Spark paths are not percent-encoded, so they are encoded first.
    """
    if scheme := urlsplit(uri).scheme:
        uri = ARROW_SCHEMES.get(scheme, scheme) + quote(uri[len(scheme) :], safe=":/@")
    return fs.FileSystem.from_uri(uri)
