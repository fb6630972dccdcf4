"""Declared schemas of the landed tables and the fixed value lists.

Every landed table is read with one of these schemas (Spark DDL text), never
with an inferred one: a declared schema keeps empty or all-null payloads typed and lets the
scan read only the columns a job uses.
"""

from __future__ import annotations

TRACKER_TOOL_ID = 1
# Names of the tools that dashboard users have accounts with.
TOOL_NAMES = {TRACKER_TOOL_ID: "tracker"}

TRACKER_PROJECTS = (
    "id BIGINT, snapshot_id BIGINT, fetched_at TIMESTAMP, name STRING, description STRING, "
    "members ARRAY<STRUCT<id: BIGINT, full_name: STRING, role: BIGINT>>, "
    "roles ARRAY<STRUCT<id: BIGINT, name: STRING>>"
)

TRACKER_TASKS = (
    "id BIGINT, snapshot_id BIGINT, fetched_at TIMESTAMP, project BIGINT, subject STRING, "
    "status BIGINT, status_extra_info STRUCT<name: STRING>, assigned_to BIGINT, "
    "user_story BIGINT, user_story_extra_info STRUCT<id: BIGINT>, is_blocked BOOLEAN, "
    "created_date STRING, modified_date STRING, finished_date STRING, due_date STRING, "
    "tags ARRAY<ARRAY<STRING>>"
)

TRACKER_STORIES = (
    "id BIGINT, snapshot_id BIGINT, fetched_at TIMESTAMP, project BIGINT, subject STRING, "
    "is_closed BOOLEAN, epic BIGINT"
)

TRACKER_EPICS = (
    "id BIGINT, snapshot_id BIGINT, fetched_at TIMESTAMP, project BIGINT, subject STRING"
)

TRACKER_ISSUES = (
    "id BIGINT, snapshot_id BIGINT, fetched_at TIMESTAMP, project BIGINT, subject STRING, "
    "status BIGINT, status_extra_info STRUCT<name: STRING>, owner BIGINT, type BIGINT, "
    "severity BIGINT, priority BIGINT, created_date STRING, modified_date STRING"
)

ISSUE_ATTRIBUTES = (
    "id BIGINT, snapshot_id BIGINT, fetched_at TIMESTAMP, project BIGINT, kind STRING, name STRING"
)

TRACKER_TASK_CHANGES = (
    "id BIGINT, snapshot_id BIGINT, fetched_at TIMESTAMP, project BIGINT, task BIGINT, changed_at TIMESTAMP, "
    "from_status BIGINT, to_status BIGINT, to_is_closed BOOLEAN"
)
# Profiles stay JSON text: their fields come and go.
TRACKER_USERS = "id BIGINT, snapshot_id BIGINT, fetched_at TIMESTAMP, body STRING"

APP_USERS = (
    "user_id BIGINT, username STRING, email STRING, created_at TIMESTAMP"
)
APP_ACCOUNTS = ("user_id BIGINT, tool_id INT, account STRING")
APP_USER_ROLES = ("user_id BIGINT, role_id INT")
APP_ROLES = ("role_id INT, role_name STRING")
APP_PERMISSIONS = (
    "permission_id INT, permission_name STRING, description STRING"
)
APP_ROLE_PERMISSIONS = ("role_id INT, permission_id INT")

TABLE_SCHEMAS: dict[str, str] = {
    "tracker_projects": TRACKER_PROJECTS,
    "tracker_tasks": TRACKER_TASKS,
    "tracker_stories": TRACKER_STORIES,
    "tracker_epics": TRACKER_EPICS,
    "tracker_issues": TRACKER_ISSUES,
    "issue_attributes": ISSUE_ATTRIBUTES,
    "tracker_task_changes": TRACKER_TASK_CHANGES,
    "tracker_users": TRACKER_USERS,
    "app_users": APP_USERS,
    "app_accounts": APP_ACCOUNTS,
    "app_user_roles": APP_USER_ROLES,
    "app_roles": APP_ROLES,
    "app_permissions": APP_PERMISSIONS,
    "app_role_permissions": APP_ROLE_PERMISSIONS,
}

TRACKER_TABLES = (
    "tracker_projects", "tracker_tasks", "tracker_stories",
    "tracker_epics", "tracker_issues", "issue_attributes",
)

# Issue attribute kinds, one per tracker endpoint.
ISSUE_ATTRIBUTE_KINDS = ("type", "severity", "priority")

# Severity names, lowest to highest, as the dashboard accepts them.
SEVERITIES = ("Wishlist", "Minor", "Normal", "Important", "Critical")
# Priority names, lowest to highest.
PRIORITIES = ("Low", "Normal", "High")
# Issue types the dashboard reports, in report order.
REPORTED_ISSUE_TYPES = ("Bug", "Enhancement", "Question")

# Name and flag of the placeholder epic that every project version gets.
DEFAULT_EPIC_ID = "0"
DEFAULT_EPIC_NAME = "epicless"
