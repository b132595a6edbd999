"""Reference SQL for the queries of :mod:`kerbside.queries.routing` that have a unique correct result."""

from kerbside.queries.shared_sql import CENTER, divide_half_up, leg_distance, statement

ROUTING_PROBLEM_NODES = statement(
    f"""
    SELECT run_date, row_number() OVER (PARTITION BY run_date ORDER BY order_id) AS node, order_id, lat, lon, demand,
           start_min, end_min
    FROM order_terms
    UNION ALL SELECT DISTINCT run_date, 0, NULL, {CENTER[0]}, {CENTER[1]}, 0, 0, 1440 FROM order_terms"""
)

ROUTE_LEGS = statement("SELECT * EXCLUDE (run_date, driver_id) FROM plan_legs")

ROUTE_DISTANCE_MATRIX = statement(
    f"""
    SELECT plan_id, a.node AS from_node, b.node AS to_node, {leg_distance("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_m,
           distance_m * 3 // 2000 + 5 AS travel_min
    FROM plan_nodes a JOIN plan_nodes b USING (plan_id) WHERE NOT a.is_return AND NOT b.is_return"""
)

ROUTE_LOAD_AUDIT = statement("""
    SELECT plan_id, leg_no, demand, (sum(demand) OVER (PARTITION BY plan_id ORDER BY leg_no))::BIGINT AS running_load,
           capacity, running_load > capacity AS over_capacity, running_m, running_m > 50000 AS over_distance
    FROM (SELECT plan_id, leg_no, running_m, CASE WHEN is_return THEN 0 ELSE coalesce(demand, 50) END AS demand,
                 CASE WHEN NOT isnan(capacity_kg) THEN floor(capacity_kg * 10)::BIGINT END AS capacity
          FROM plan_legs LEFT JOIN order_terms USING (run_date, order_id)
          LEFT JOIN clean_drivers USING (run_date, driver_id))""")

# Each node's time window constrains every other node in the plan via the minimum and maximum time between them.
ROUTE_SCHEDULE = statement(
    """
    SELECT plan_id, leg_no, order_id, start_min, end_min, feasible,
           CASE WHEN feasible THEN low::INT END AS earliest_min,
           CASE WHEN feasible THEN high::INT END AS latest_min
    FROM (SELECT *, bool_and(low <= high) OVER (PARTITION BY plan_id) AS feasible FROM bounds) WHERE NOT is_depot""",
    places="""
    SELECT plan_id, leg_no, order_id, is_return AS is_depot, running_min,
           CASE WHEN is_return THEN 0 ELSE coalesce(start_min, 540) END AS start_min,
           CASE WHEN is_return THEN 1440 ELSE coalesce(end_min, 1260) END AS end_min
    FROM plan_legs LEFT JOIN order_terms USING (run_date, order_id)
    UNION ALL SELECT DISTINCT plan_id, 0, NULL, true, 0, 0, 1440 FROM plan_legs""",
    bounds="""
    SELECT p.*, max(q.start_min + p.running_min - q.running_min - 30 * greatest(q.leg_no - p.leg_no, 0)) AS low,
           min(q.end_min + p.running_min - q.running_min + 30 * greatest(p.leg_no - q.leg_no, 0)) AS high
    FROM places p JOIN places q USING (plan_id) GROUP BY ALL""",
)

_LEG_ENDPOINTS = [
    f"coalesce(stops[{stop_index}].{axis}, {depot_coord})"
    for stop_index in ("i", "i + 1")
    for axis, depot_coord in zip(("lat", "lon"), CENTER)
]

ROUTE_ASSEMBLY = statement(f"""
    SELECT *, list_sum([{leg_distance(*_LEG_ENDPOINTS)} FOR i IN range(len(stops) + 1)])::BIGINT AS total_distance_m,
           {divide_half_up("total_distance_m", "1000", 2)} AS total_distance_km
    FROM (SELECT run_date, driver_id,
                 list({{order_id: order_id, lat: lat, lon: lon, sequence: n::INT}} ORDER BY n) AS stops
          FROM (SELECT *, row_number() OVER (PARTITION BY run_date, driver_id ORDER BY scanned_at, scan_id) AS n
                FROM first_visits)
          GROUP BY run_date, driver_id)""")

UNASSIGNED_ORDERS = statement("""
    SELECT run_date, order_id, district, priority, weight_kg,
           (SELECT min(run_date) FROM planned_stops p WHERE p.order_id = o.order_id AND p.run_date > o.run_date)
           AS next_planned_date
    FROM clean_orders o ANTI JOIN planned_stops USING (run_date, order_id)""")
