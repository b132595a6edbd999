"""Reference SQL for the queries of :mod:`kerbside.queries.roads`."""

from kerbside.queries.shared_sql import (
    DRIVABLE,
    failed_rules,
    length,
    filter_valid_positions,
    snap_to_grid,
    statement,
    distance_to_segment,
    utm,
)


def _slab_interval(axis: str, low: float, high: float) -> tuple[str, str]:
    """Return SQL for the entry and exit fractions of the segment from ``a`` to ``b`` against one axis's bounds."""
    bound_fractions = ", ".join(
        f"({bound}e0 - a.{axis}) / (b.{axis} - a.{axis})" for bound in (low, high)
    )
    is_parallel = f"a.{axis} = b.{axis}"
    return (
        f"CASE WHEN NOT {is_parallel} THEN least({bound_fractions}) WHEN a.{axis} BETWEEN {low}e0 AND {high}e0 THEN 0 ELSE 2 END",
        f"CASE WHEN NOT {is_parallel} THEN greatest({bound_fractions}) ELSE 1 END",
    )


_ENTRIES, _EXITS = zip(
    _slab_interval("lat", 29.9, 30.2), _slab_interval("lon", 31.1, 31.5)
)

ROAD_SELECTION = statement(
    f"""
    SELECT DISTINCT run_date, road_id, road_type
    FROM (SELECT *, unnest(line) AS a, unnest(list_append(line[2:], line[-1])) AS b
          FROM (SELECT *, {filter_valid_positions("geometry_nodes")} AS line FROM road_entries
                WHERE road_id IS NOT NULL AND {DRIVABLE}))
    WHERE a IS NOT NULL AND greatest(0, {", ".join(_ENTRIES)}) <= least(1, {", ".join(_EXITS)})"""
)

CURRENT_ROAD_NETWORK = statement(f"""
    SELECT * EXCLUDE (xy), {length("xy")} AS length_m, length_m * 0.06e0 / nullif(speed_kmh, 0) AS drive_min
    FROM road_network""")

_CHANGED_COLUMNS = failed_rules(
    **{
        name: f"n.{name} IS NOT DISTINCT FROM o.{name}"
        for name in (
            "geometry_nodes",
            "is_oneway",
            "maxspeed_raw",
            "road_name",
            "road_type",
        )
    }
)

ROAD_SNAPSHOT_CHANGES = statement(
    f"""
    FROM (SELECT day AS run_date, road_id, previous_date,
                 CASE WHEN o.run_date IS NULL THEN 'added' WHEN n.run_date IS NULL THEN 'removed'
                      ELSE 'changed' END AS change,
                 CASE WHEN change = 'changed' THEN {_CHANGED_COLUMNS} ELSE [] END AS changed_fields
          FROM (FROM snapshots JOIN steps ON run_date = day) n
          FULL JOIN (FROM snapshots JOIN steps ON run_date = previous_date) o USING (day, previous_date, road_id))
    WHERE change <> 'changed' OR len(changed_fields) > 0""",
    snapshots="""
    FROM road_entries WHERE road_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, road_id ORDER BY extract_id DESC, place DESC) = 1""",
    steps="""
    SELECT run_date AS day, lag(run_date) OVER (ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT run_date FROM snapshots) QUALIFY previous_date IS NOT NULL""",
)

_NEAREST_ROADS = f"""
    SELECT order_id, min(road_id) AS road_id, arg_min(road_type, road_id) AS road_type,
           CASE WHEN min(metres) < 0.001 THEN 0 ELSE min(metres) END AS distance_m
    FROM (SELECT order_id, road_id, road_type, {distance_to_segment("p")} AS metres
          FROM (SELECT order_id, {utm("lat", "lon")} AS p FROM loaded_orders)
          JOIN (SELECT road_id, road_type, unnest(xy[:-2]) AS a, unnest(xy[2:]) AS b
                FROM road_network WHERE len(xy) >= 2)
            ON p.x BETWEEN least(a.x, b.x) - 501 AND greatest(a.x, b.x) + 501
           AND p.y BETWEEN least(a.y, b.y) - 501 AND greatest(a.y, b.y) + 501
          QUALIFY metres <= min(metres) OVER (PARTITION BY order_id) + 0.001)
    GROUP BY order_id HAVING min(metres) <= 500"""

ORDER_NEAREST_ROAD = statement(
    "SELECT order_id, road_id, road_type, distance_m FROM loaded_orders LEFT JOIN nearest_roads USING (order_id)",
    nearest_roads=_NEAREST_ROADS,
)

ROAD_COVERAGE_GAPS = statement(
    """
    SELECT lat_index, lon_index, count(*) AS order_count, count(*) FILTER (uncovered) AS uncovered_orders,
           uncovered_orders / order_count AS uncovered_share,
           (SELECT district FROM cell_orders t
            WHERE t.lat_index = c.lat_index AND t.lon_index = c.lon_index AND t.uncovered AND t.district IS NOT NULL
            GROUP BY district ORDER BY count(*) DESC, district LIMIT 1) AS top_district
    FROM cell_orders c GROUP BY lat_index, lon_index HAVING uncovered_orders > 0""",
    nearest_roads=_NEAREST_ROADS,
    cell_orders=f"""
    SELECT {snap_to_grid("lat")} AS lat_index, {snap_to_grid("lon")} AS lon_index, district, road_id IS NULL AS uncovered
    FROM loaded_orders LEFT JOIN nearest_roads USING (order_id)""",
)
