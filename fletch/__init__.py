"""fletch: Spark jobs that turn stored archery results into clean tables.

The library reads stored web pages, paged API responses, raw match exports,
athlete lists and document text lines, and derives match tables, leaderboards,
rosters, registries and reports from them with DataFrame operations.

Layout:
    sources    -- reading tables, JSON payloads and HTML markup into relations
    functions  -- column expressions (text cleaning, score keys, dates, slugs)
    operators  -- DataFrame -> DataFrame steps (winners, members, joins, ...)
    plans      -- named jobs of the form job(spark, base_dir) -> DataFrame
    streaming  -- incremental versions of jobs for data that keeps arriving
"""

__version__ = "0.1.0"
