"""Declared schemas of the raw exports and of the cleaned tables.

Raw tables are always bound to these schemas by column name; extra columns in
an export are ignored and a missing column reads as NULL.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


LANGUAGES = StructType(_strings("repo_name", "language"))

LICENSES = StructType(_strings("repo_name", "license"))

FILES = StructType(
    _strings("repo_name", "ref", "path")
    + [StructField("mode", LongType(), True)]
    + _strings("id", "symlink_target")
)

CONTENTS = StructType(
    [
        StructField("id", StringType(), True),
        StructField("size", LongType(), True),
        StructField("content", StringType(), True),
        StructField("binary", BooleanType(), True),
        StructField("copies", LongType(), True),
    ]
    + _strings("sample_repo_name", "sample_ref", "sample_path")
    + [StructField("sample_mode", LongType(), True)]
    + _strings("sample_symlink_target")
)

COMMITS = StructType(
    _strings("commit", "tree", "parent", "author", "committer", "subject", "message", "repo_name")
)

LICENSE_TEXTS = StructType(_strings("license", "text"))

LICENSE_FILES = StructType(
    _strings("id")
    + [StructField("size", LongType(), True)]
    + _strings("content", "sample_repo_name", "sample_ref", "sample_path")
)

RAW = {
    "languages": LANGUAGES,
    "licenses": LICENSES,
    "files": FILES,
    "contents": CONTENTS,
    "commits": COMMITS,
    "license_texts": LICENSE_TEXTS,
    "license_files": LICENSE_FILES,
}

CLEAN_LANGUAGES = StructType(
    [
        StructField("repo_name", StringType(), True),
        StructField("language_name", ArrayType(StringType(), True), True),
        StructField("language_bytes", ArrayType(LongType(), True), True),
    ]
)

# Author outputs carry the historical mix of prefixed and unprefixed names.
AUTHOR_COLUMNS = ("author_name", "author_email", "author_time_sec", "tz_offset", "date_seconds", "date_nanos")
COMMITTER_COLUMNS = (
    "committer_name",
    "committer_email",
    "committer_time_sec",
    "committer_tz_offset",
    "committer_date_seconds",
    "committer_date_nanos",
)
COMMIT_KEEP = ("commit", "tree", "parent", "subject", "message", "repo_name")

CLEAN_COMMITS = StructType(
    _strings(*COMMIT_KEEP)
    + [
        StructField(n, StringType() if n.endswith(("_name", "_email")) else LongType(), True)
        for n in AUTHOR_COLUMNS + COMMITTER_COLUMNS
    ]
)

# Columns that identify a row; a row missing one of them is quarantined at ingest.
REQUIRED = {
    "languages": ("repo_name",),
    "licenses": ("repo_name",),
    "files": ("repo_name", "ref", "path"),
    "contents": ("id", "sample_repo_name"),
    "commits": ("commit", "repo_name"),
}

# Columns of nested text that the cleaned tables are decoded from.
DECODED = {"languages": ("language",), "commits": ("author", "committer")}

# Columns that must hold a 40-character lower-case hexadecimal git id.
GIT_IDS = {"contents": ("id",), "commits": ("commit",)}
