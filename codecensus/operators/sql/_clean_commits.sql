-- Flatten the author and committer JSON: strict JSON, exact-case wrapper key,
-- name, email, time_sec and an object-valued date required.
commit_checked AS (
  SELECT *,
    CASE WHEN json_valid(author) THEN coalesce(json_type(author, '$.author') = 'OBJECT' AND json_exists(author, '$.author.name') AND json_exists(author, '$.author.email') AND json_exists(author, '$.author.time_sec') AND json_type(author, '$.author.date') = 'OBJECT', false) ELSE false END AS author_ok,
    CASE WHEN json_valid(committer) THEN coalesce(json_type(committer, '$.committer') = 'OBJECT' AND json_exists(committer, '$.committer.name') AND json_exists(committer, '$.committer.email') AND json_exists(committer, '$.committer.time_sec') AND json_type(committer, '$.committer.date') = 'OBJECT', false) ELSE false END AS committer_ok
  FROM commits
),
clean_commits AS (
  SELECT commit, tree, parent, subject, message, repo_name,
    CASE WHEN author_ok THEN json_extract_string(author, '$.author.name') END AS author_name,
    CASE WHEN author_ok THEN json_extract_string(author, '$.author.email') END AS author_email,
    CASE WHEN author_ok THEN CASE WHEN regexp_full_match(json_extract_string(author, '$.author.time_sec'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(json_extract_string(author, '$.author.time_sec') AS DECIMAL(38,9)) = floor(TRY_CAST(json_extract_string(author, '$.author.time_sec') AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(json_extract_string(author, '$.author.time_sec') AS DECIMAL(38,9)) AS BIGINT) END END AS author_time_sec,
    CASE WHEN author_ok THEN CASE WHEN regexp_full_match(json_extract_string(author, '$.author.tz_offset'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(json_extract_string(author, '$.author.tz_offset') AS DECIMAL(38,9)) = floor(TRY_CAST(json_extract_string(author, '$.author.tz_offset') AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(json_extract_string(author, '$.author.tz_offset') AS DECIMAL(38,9)) AS BIGINT) END END AS tz_offset,
    CASE WHEN author_ok THEN CASE WHEN regexp_full_match(json_extract_string(author, '$.author.date.seconds'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(json_extract_string(author, '$.author.date.seconds') AS DECIMAL(38,9)) = floor(TRY_CAST(json_extract_string(author, '$.author.date.seconds') AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(json_extract_string(author, '$.author.date.seconds') AS DECIMAL(38,9)) AS BIGINT) END END AS date_seconds,
    CASE WHEN author_ok THEN CASE WHEN regexp_full_match(json_extract_string(author, '$.author.date.nanos'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(json_extract_string(author, '$.author.date.nanos') AS DECIMAL(38,9)) = floor(TRY_CAST(json_extract_string(author, '$.author.date.nanos') AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(json_extract_string(author, '$.author.date.nanos') AS DECIMAL(38,9)) AS BIGINT) END END AS date_nanos,
    CASE WHEN committer_ok THEN json_extract_string(committer, '$.committer.name') END AS committer_name,
    CASE WHEN committer_ok THEN json_extract_string(committer, '$.committer.email') END AS committer_email,
    CASE WHEN committer_ok THEN CASE WHEN regexp_full_match(json_extract_string(committer, '$.committer.time_sec'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(json_extract_string(committer, '$.committer.time_sec') AS DECIMAL(38,9)) = floor(TRY_CAST(json_extract_string(committer, '$.committer.time_sec') AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(json_extract_string(committer, '$.committer.time_sec') AS DECIMAL(38,9)) AS BIGINT) END END AS committer_time_sec,
    CASE WHEN committer_ok THEN CASE WHEN regexp_full_match(json_extract_string(committer, '$.committer.tz_offset'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(json_extract_string(committer, '$.committer.tz_offset') AS DECIMAL(38,9)) = floor(TRY_CAST(json_extract_string(committer, '$.committer.tz_offset') AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(json_extract_string(committer, '$.committer.tz_offset') AS DECIMAL(38,9)) AS BIGINT) END END AS committer_tz_offset,
    CASE WHEN committer_ok THEN CASE WHEN regexp_full_match(json_extract_string(committer, '$.committer.date.seconds'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(json_extract_string(committer, '$.committer.date.seconds') AS DECIMAL(38,9)) = floor(TRY_CAST(json_extract_string(committer, '$.committer.date.seconds') AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(json_extract_string(committer, '$.committer.date.seconds') AS DECIMAL(38,9)) AS BIGINT) END END AS committer_date_seconds,
    CASE WHEN committer_ok THEN CASE WHEN regexp_full_match(json_extract_string(committer, '$.committer.date.nanos'), '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST(json_extract_string(committer, '$.committer.date.nanos') AS DECIMAL(38,9)) = floor(TRY_CAST(json_extract_string(committer, '$.committer.date.nanos') AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(json_extract_string(committer, '$.committer.date.nanos') AS DECIMAL(38,9)) AS BIGINT) END END AS committer_date_nanos
  FROM commit_checked
)
