"""sprintlake: a Spark warehouse and metric library for project-tracker snapshots.

Raw tracker payloads (projects, tasks, stories, epics, issues and issue
attributes), landed once per weekly snapshot, become a versioned warehouse
(type 2 dimensions, append-only facts, bridges, calendar, load manifest), and
the dashboard metrics are computed for every user and project in one pass.

Modules:
    sources    -- declared-schema readers for landed tables, JSON payloads, JDBC
    functions  -- column expressions: tracker dates, ids, surrogate keys, rounding
    operators  -- DataFrame -> DataFrame building blocks (latest rows, history, ...)
    plans      -- the named jobs: one function per job taking (spark, source_dir)
    streaming  -- Structured Streaming versions of the incremental jobs
    cli        -- run any job from the command line (spark-submit sprintlake/cli.py JOB SOURCE_DIR)
"""

__version__ = "0.1.0"
