"""Row visibility per tenant segment, write policies and access decisions.

Visibility is computed for all tenant segments at once, as (segment, row) pairs,
instead of one query per session: the parcel ends are exploded and joined to the small
segment lookup, so each fact row is read once for every
tenant. A segment without a department sees no parcels.

These are transformations, not access control: anyone holding the Spark session can
read the underlying files. Write filtered extracts for untrusted readers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelgrid.functions.images import image_decimal
from parcelgrid.functions.keys import office_label, parse_int

#: Session users that may claim any employee's context (login is not checked).
ADMIN_USERS = ("app_owner", "postgres", "admin")

#: Table rights per role: (namespaces, actions) pairs. ``owner`` and ``ddl_admin``
#: may do everything; ``security_admin`` manages roles and has no table rights.
ROLE_GRANTS: dict[str, list[tuple[tuple[str, ...], tuple[str, ...]]]] = {
    "reader": [(("app", "ref"), ("SELECT",))],
    "writer": [
        (("app", "ref"), ("SELECT", "INSERT", "UPDATE", "DELETE")),
        (("app",), ("EXECUTE",)),
    ],
    "auditor": [(("app", "ref", "audit", "stg"), ("SELECT",))],
    "dml_admin": [(("app", "ref", "stg"), ("SELECT", "INSERT", "UPDATE", "DELETE"))],
    "security_admin": [],
}
SUPER_ROLES = ("owner", "ddl_admin")

#: The governed tables and the operator that decides their visible rows.
GOVERNED_TABLES = ("parcels", "parcel_movements", "postal_clients", "employees")


def _segments_with_department(segments: DataFrame) -> DataFrame:
    return segments.filter(F.col("department_id").isNotNull()).select(
        F.col("id").alias("segment_id"), "department_id"
    )


def _segment_ids(segments: DataFrame) -> DataFrame:
    return segments.select(F.col("id").alias("segment_id"))


def visible_parcel_rows(parcels: DataFrame, segments: DataFrame) -> DataFrame:
    """Whole rows of the parcels leaving or arriving at a segment's office, with ``segment_id``."""
    ends = F.explode(F.array_distinct(F.array("departure_department_id", "arrival_department_id")))
    rows = parcels.withColumn("department_id", ends)
    return rows.join(_segments_with_department(segments), "department_id").drop("department_id")


def visible_parcels(parcels: DataFrame, segments: DataFrame) -> DataFrame:
    """(segment_id, parcel_id) for parcels leaving or arriving at the segment's office."""
    return visible_parcel_rows(parcels, segments).select("segment_id", F.col("id").alias("parcel_id"))


def visible_movement_rows(movements: DataFrame, segments: DataFrame) -> DataFrame:
    """Movements stamped with a tenant segment, one row per (segment, movement)."""
    return (
        movements.select(
            F.col("rls_segment_id").alias("segment_id"),
            F.col("id").alias("movement_id"),
            "parcel_id",
            "employee_id",
        )
        .join(_segment_ids(segments), "segment_id", "left_semi")
        .dropDuplicates(["segment_id", "movement_id"])
    )


def visible_movements(movements: DataFrame, segments: DataFrame) -> DataFrame:
    return visible_movement_rows(movements, segments).select("segment_id", "movement_id")


def visible_clients(parcels: DataFrame, clients: DataFrame, segments: DataFrame) -> DataFrame:
    """(segment_id, client_id) for senders and recipients of visible parcels.

    Parcels are first reduced to distinct (office, client) pairs, so a client with many
    parcels through the same office costs one row before the segment join.
    """
    pairs = (
        parcels.select(
            F.explode(
                F.array_distinct(F.array("departure_department_id", "arrival_department_id"))
            ).alias("department_id"),
            F.array_distinct(F.array("sender_client_id", "recipient_client_id")).alias("parties"),
        )
        .select("department_id", F.explode("parties").alias("client_id"))
        .distinct()
    )
    return (
        pairs.join(_segments_with_department(segments), "department_id")
        .select("segment_id", "client_id")
        .distinct()
        .join(clients.select(F.col("id").alias("client_id")), "client_id", "left_semi")
        .select("segment_id", "client_id")
    )


def visible_employees(
    employees: DataFrame, movements: DataFrame, parcels: DataFrame, segments: DataFrame
) -> DataFrame:
    """(segment_id, employee_id): own staff, plus anyone who recorded a visible movement
    on a parcel visible to the same segment."""
    own = employees.select(F.col("segment_id"), F.col("id").alias("employee_id")).join(
        _segment_ids(segments), "segment_id", "left_semi"
    )
    handled = (
        movements.select(
            F.col("rls_segment_id").alias("segment_id"), "parcel_id", "employee_id"
        )
        .join(_segments_with_department(segments).select("segment_id"), "segment_id", "left_semi")
        .join(visible_parcels(parcels, segments), ["segment_id", "parcel_id"], "left_semi")
        .select("segment_id", "employee_id")
        .distinct()
        .join(employees.select(F.col("id").alias("employee_id")), "employee_id", "left_semi")
    )
    return own.unionByName(handled).distinct()


def movement_handlers(
    employees: DataFrame, movements: DataFrame, parcels: DataFrame, segments: DataFrame
) -> DataFrame:
    """Names of the staff behind each visible movement, per segment."""
    staff = visible_employees(employees, movements, parcels, segments)
    names = employees.select(F.col("id").alias("employee_id"), "last_name", "first_name")
    return (
        visible_movement_rows(movements, segments)
        .join(staff, ["segment_id", "employee_id"], "left_semi")
        .join(names, "employee_id")
        .select("segment_id", "movement_id", "parcel_id", "employee_id", "last_name", "first_name")
    )


def visibility_counts(
    parcels: DataFrame,
    movements: DataFrame,
    clients: DataFrame,
    employees: DataFrame,
    segments: DataFrame,
) -> DataFrame:
    """Visible rows of each governed table per segment, against the table's total."""
    per_table = {
        "parcels": visible_parcels(parcels, segments),
        "parcel_movements": visible_movements(movements, segments),
        "postal_clients": visible_clients(parcels, clients, segments),
        "employees": visible_employees(employees, movements, parcels, segments),
    }
    visible = None
    for name, pairs in per_table.items():
        counted = pairs.groupBy("segment_id").agg(F.count(F.lit(1)).alias("visible_rows"))
        counted = counted.withColumn("table_name", F.lit(name))
        visible = counted if visible is None else visible.unionByName(counted)
    totals = None
    for name, df in [
        ("parcels", parcels),
        ("parcel_movements", movements),
        ("postal_clients", clients),
        ("employees", employees),
    ]:
        total = df.agg(F.count_distinct("id").alias("total_rows")).withColumn(
            "table_name", F.lit(name)
        )
        totals = total if totals is None else totals.unionByName(total)
    grid = segments.select(
        F.col("id").alias("segment_id"),
        F.explode(F.array(*[F.lit(n) for n in GOVERNED_TABLES])).alias("table_name"),
    )
    return (
        grid.join(visible, ["segment_id", "table_name"], "left")
        .join(F.broadcast(totals), "table_name")
        .select(
            "segment_id",
            "table_name",
            F.coalesce("visible_rows", F.lit(0)).cast("long").alias("visible_rows"),
            F.col("total_rows").cast("long"),
        )
    )


def tenant_office_stats(
    parcels: DataFrame, departments: DataFrame, segments: DataFrame
) -> DataFrame:
    """Per segment, count and value of its visible parcels by departure office.

    Parcels are aggregated per (departure, arrival) pair first (at most offices squared
    rows), and only that small table is spread over the segments.
    """
    per_pair = parcels.groupBy("departure_department_id", "arrival_department_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("declared_value").alias("v")
    )
    names = departments.select(
        F.col("id").alias("departure_department_id"),
        office_label(F.col("city"), F.col("address")).alias("department_name"),
    )
    return (
        per_pair.select(
            "departure_department_id",
            "n",
            "v",
            F.explode(
                F.array_distinct(F.array("departure_department_id", "arrival_department_id"))
            ).alias("department_id"),
        )
        .join(_segments_with_department(segments), "department_id")
        .join(names, "departure_department_id")
        .groupBy("segment_id", "department_name")
        .agg(
            F.sum("n").cast("long").alias("parcels_count"),
            F.sum("v").cast("decimal(22,2)").alias("total_declared_value"),
        )
    )


def authorize_contexts(
    claims: DataFrame, employees: DataFrame, keep: Iterable[str] = ()
) -> DataFrame:
    """Judge claims (user, actor, segment text) to act as an employee in a segment.

    ``invalid_segment`` when the segment text is not a plain integer; ``not_authorized``
    unless the actor is an employee of that segment whose login is the session user (or
    the session user is an administrator); otherwise accepted (null reason). ``keep`` names
    further columns of the claims to return.
    """
    staff = employees.select(
        F.col("id").alias("_emp_id"),
        F.col("segment_id").alias("_emp_segment"),
        F.col("login").alias("_emp_login"),
    )
    c = claims.withColumn("segment_id", parse_int(F.col("segment_claim")))
    matched = c.join(
        staff,
        (c.actor_id == staff._emp_id) & (c.segment_id == staff._emp_segment),
        "left",
    )
    login_ok = (matched._emp_login == matched.user_name) | matched.user_name.isin(*ADMIN_USERS)
    reason = (
        F.when(F.col("segment_id").isNull(), F.lit("invalid_segment"))
        .when(F.col("_emp_id").isNull() | ~F.coalesce(login_ok, F.lit(False)), "not_authorized")
    )
    return matched.select(
        "event_id", "session_id", "actor_id", "segment_id", reason.alias("reason"), *keep
    )


def check_write_policy(
    requests: DataFrame, employees: DataFrame, segments: DataFrame
) -> DataFrame:
    """A registered parcel must depart from the registering employee's own office."""
    staff = employees.select(F.col("login").alias("_login"), F.col("segment_id").alias("_segment"))
    segs = segments.select(F.col("id").alias("_segment"), F.col("department_id").alias("_dept"))
    r = requests.join(staff, requests.login == staff._login, "left").join(segs, "_segment", "left")
    allowed = F.coalesce(F.col("_dept") == F.col("departure_department_id"), F.lit(False))
    reason = F.when(F.col("_login").isNull(), F.lit("unknown_employee")).when(
        ~allowed, F.lit("policy_violation")
    )
    return r.select("request_id", F.col("_segment").alias("segment_id"), reason.alias("reason"))


def check_view_writes(changes: DataFrame, max_kg: str = "10") -> DataFrame:
    """Judge parcel writes made through the light-parcels view (weight <= ``max_kg``).

    Inserts lack required columns, deletes are not allowed through the view, and an
    update must touch a visible row and leave it visible.
    """
    limit = F.lit(max_kg).cast("decimal(38,6)")
    old_w = image_decimal(F.col("old_data"), "weight_kg", 38, 6)
    new_w = image_decimal(F.col("new_data"), "weight_kg", 38, 6)
    reason = (
        F.when(F.col("operation") == "INSERT", F.lit("missing_columns"))
        .when(F.col("operation") == "DELETE", F.lit("not_allowed"))
        .when(F.col("operation") == "UPDATE", F.when(
            old_w.isNull() | (old_w > limit), F.lit("not_visible")
        ).when(new_w.isNull() | (new_w > limit), F.lit("check_option")))
    )
    return changes.select("change_id", "operation", reason.alias("reason"))


def _grant_expr(role: Column, namespace: Column, action: Column) -> Column:
    allowed = role.isin(*SUPER_ROLES)
    for role_name, rules in ROLE_GRANTS.items():
        for namespaces, actions in rules:
            allowed = allowed | (
                (role == role_name) & namespace.isin(*namespaces) & action.isin(*actions)
            )
    return F.coalesce(allowed, F.lit(False))


def access_decisions(accesses: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Label each logged (user, object, action) as allowed or denied by the role grants.

    ``keep`` names further columns of the log to return.
    """
    namespace = F.substring_index(F.col("object_name"), ".", 1)
    return accesses.select(
        "event_id",
        "user_name",
        "role_name",
        "object_name",
        F.col("operation").alias("action"),
        _grant_expr(F.col("role_name"), namespace, F.col("operation")).alias("allowed"),
        *keep,
    )


def grants_table(spark) -> DataFrame:
    """The role grants as rows (role, namespace, action), for reports and joins."""
    rows: Iterable[tuple[str, str, str]] = (
        (role, ns, action)
        for role, rules in ROLE_GRANTS.items()
        for namespaces, actions in rules
        for ns in namespaces
        for action in actions
    )
    return spark.createDataFrame(list(rows), "role_name string, namespace string, action string")


def _image_num(text: Column, key: str) -> Column:
    return F.get_json_object(text, f"$.{key}").try_cast("long")


def check_tenant_writes(changes: DataFrame, employees: DataFrame, segments: DataFrame) -> DataFrame:
    """Judge row changes by the writing employee's tenant segment (login = changed_by).

    Administrators (``ADMIN_USERS``) bypass the policies.

    * parcel_movements: the new row must carry the caller's segment as tenant stamp; an
      update or delete of a row stamped with another segment touches nothing.
    * parcels: the new row must depart from the segment's office; an update or delete of
      a parcel that neither leaves nor reaches that office touches nothing.
    * clients and employees are readable only: an insert fails, an update or delete of a
      row touches nothing.

    ``reason`` is ``unknown_employee``, ``policy_violation`` (the write is refused) or
    ``not_visible`` (the statement runs but the row is invisible, so nothing changes).
    """
    staff = employees.select(F.col("login").alias("_login"), F.col("segment_id").alias("_segment"))
    segs = segments.select(F.col("id").alias("_segment"), F.col("department_id").alias("_dept"))
    c = changes.join(staff, changes.changed_by == staff._login, "left").join(segs, "_segment", "left")
    op = F.col("operation")
    old, new = F.col("old_data"), F.col("new_data")
    seg, dept = F.col("_segment"), F.col("_dept")

    def is_true(x: Column) -> Column:
        return F.coalesce(x, F.lit(False))

    old_stamp_ok = is_true(_image_num(old, "rls_segment_id") == seg)
    new_stamp_ok = is_true(_image_num(new, "rls_segment_id") == seg)
    old_parcel_visible = is_true(
        (_image_num(old, "departure_department_id") == dept)
        | (_image_num(old, "arrival_department_id") == dept)
    )
    new_parcel_ok = is_true(_image_num(new, "departure_department_id") == dept)
    table = F.col("table_name")
    reason = (
        F.when(F.col("changed_by").isin(*ADMIN_USERS), F.lit(None).cast("string"))
        .when(F.col("_login").isNull(), F.lit("unknown_employee"))
        .when(
            table == "parcel_movements",
            F.when((op != "INSERT") & ~old_stamp_ok, F.lit("not_visible")).when(
                (op != "DELETE") & ~new_stamp_ok, F.lit("policy_violation")
            ),
        )
        .when(
            table == "parcels",
            F.when((op != "INSERT") & ~old_parcel_visible, F.lit("not_visible")).when(
                (op != "DELETE") & ~new_parcel_ok, F.lit("policy_violation")
            ),
        )
        .when(
            table.isin("clients", "employees"),
            F.when(op == "INSERT", F.lit("policy_violation")).otherwise(F.lit("not_visible")),
        )
    )
    return c.select("change_id", "table_name", "operation", "changed_by", F.col("_segment").alias("segment_id"), reason.alias("reason"))
