"""Column expressions shared by the jobs; all are built-in Spark functions."""

from sprintlake.functions.dates import date_key, tracker_date, week_start
from sprintlake.functions.ids import fact_key, id_text, surrogate_key, tracker_account_id

__all__ = [
    "date_key", "tracker_date", "week_start",
    "fact_key", "id_text", "surrogate_key", "tracker_account_id",
]
