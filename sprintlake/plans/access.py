"""Dashboard access reports: role sets and effective permissions of users.

Joins carry no hints: adaptive execution broadcasts a role or permission
table if its measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.plans.common import open_tables


def role_names_per_user(app_users: DataFrame, app_user_roles: DataFrame, app_roles: DataFrame) -> DataFrame:
    """``(user_id, role_names)``: each user's distinct role names, sorted; empty if none.

    Role ids without a role row are ignored. The set per user is bounded by
    the fixed number of roles.
    """
    held = app_user_roles.join(app_roles, "role_id", "inner").select("user_id", "role_name")
    sets = held.groupBy("user_id").agg(F.sort_array(F.collect_set("role_name")).alias("role_names"))
    return (app_users.select("user_id").join(sets, "user_id", "left")
            .select("user_id", F.coalesce("role_names", F.array().cast("array<string>")).alias("role_names")))


def user_role_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dashboard user with the sorted set of application role names they hold."""
    t = open_tables(spark, source_dir)
    roles = role_names_per_user(t.app_users, t.app_user_roles, t.app_roles)
    return (t.app_users.select("user_id", "username", "email").join(roles, "user_id", "left")
            .select("user_id", "username", "email", "role_names"))


USER_ROLE_SETS_SQL = """
SELECT u.user_id, u.username, u.email,
  coalesce((SELECT list(DISTINCT r.role_name ORDER BY r.role_name)
            FROM app_user_roles ur JOIN app_roles r ON r.role_id = ur.role_id
            WHERE ur.user_id = u.user_id), []) AS role_names
FROM app_users u
"""


def user_effective_permissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (user, permission name) over all of a user's roles."""
    t = open_tables(spark, source_dir)
    grants = (t.app_role_permissions.join(t.app_permissions, "permission_id", "inner")
              .select("role_id", "permission_name").distinct())
    held = t.app_user_roles.join(t.app_users.select("user_id"), "user_id", "left_semi")
    return (held.join(grants, "role_id", "inner")
            .select("user_id", "permission_name").distinct())


USER_EFFECTIVE_PERMISSIONS_SQL = """
SELECT DISTINCT ur.user_id, p.permission_name
FROM app_users u
JOIN app_user_roles ur ON ur.user_id = u.user_id
JOIN app_role_permissions rp ON rp.role_id = ur.role_id
JOIN app_permissions p ON p.permission_id = rp.permission_id
"""
