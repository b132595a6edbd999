"""Reference SQL for the queries in :mod:`kerbside.queries.uploads`."""

_DOCUMENTS = "(SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM raw_uploads)"


def _select_records(dataset: str, columns: str, path: str = "$") -> str:
    return f"""
        SELECT upload_id, record_no::INT AS record_no, run_date, {columns}
        FROM (SELECT upload_id, run_date, generate_subscripts(entries, 1) AS record_no, unnest(entries) AS r
              FROM (SELECT *, json_extract(document, '{path}[*]') AS entries FROM {_DOCUMENTS}
                    WHERE dataset = '{dataset}' AND json_type(document, '{path}') = 'ARRAY')
              WHERE list_bool_and([coalesce(json_type(e) = 'OBJECT', false) FOR e IN entries]))"""


def _extract_strings(*fields: str) -> str:
    return ", ".join(f"r ->> '{field}' AS {field}" for field in fields)


def _extract_number(field: str, data_type: str = "DOUBLE", record: str = "r") -> str:
    return f"try_cast({record} ->> '{field}' AS {data_type})"


def _extract_array(field: str, element_expr: str) -> str:
    return f"CASE WHEN json_type(r, '$.{field}') = 'ARRAY' THEN [{element_expr} FOR e IN json_extract(r, '$.{field}[*]')] END"


_LAT = _extract_number("lat", record="e")
_LON = _extract_number("lon", record="e")

UPLOAD_RECORD_COUNTS = f"""
    SELECT upload_id, dataset, run_date, source,
           CASE WHEN document IS NULL THEN 'unreadable' WHEN json_type(document) = 'ARRAY' THEN 'array'
                WHEN json_type(document, '$.elements') = 'ARRAY' THEN 'elements' ELSE 'other' END AS shape,
           (CASE shape WHEN 'array' THEN json_array_length(document)
                       WHEN 'elements' THEN json_array_length(document, '$.elements')
                       ELSE 0 END)::BIGINT AS record_count,
           coalesce(strlen(body), 0) AS body_bytes
    FROM {_DOCUMENTS}"""

ORDER_FILES_READ = _select_records(
    "orders",
    f"""{_extract_strings("order_id")}, {_extract_number("lat")} AS lat, {_extract_number("lon")} AS lon, {_extract_strings("district", "priority")},
        {_extract_number("weight_kg")} AS weight_kg, {_extract_strings("created_at", "delivery_window_start", "delivery_window_end")}""",
)

DRIVER_FILES_READ = _select_records(
    "drivers",
    f"""{_extract_strings("driver_id")}, {_extract_number("lat")} AS lat, {_extract_number("lon")} AS lon, {_extract_number("capacity_kg")} AS capacity_kg,
        coalesce(r ->> 'status', 'available') AS status, r ->> 'district' AS home_district""",
)

ROAD_FILES_READ = _select_records(
    "roads",
    f"""{_extract_number("id", "BIGINT")} AS road_id, r ->> '$.tags.highway' AS road_type,
        r ->> '$.tags.maxspeed' AS maxspeed_raw,
        r ->> '$.tags.name' AS road_name, r ->> '$.tags.oneway' AS is_oneway,
        coalesce(list_sort(json_keys(r, '$.tags')), []) AS tag_names,
        {_extract_array("geometry", f"{{lon: {_LON}, lat: {_LAT}}}")} AS geometry_nodes""",
    path="$.elements",
)

_STOP = f"{{order_id: e ->> 'order_id', lat: {_LAT}, lon: {_LON}, sequence: {_extract_number('sequence', 'INT', 'e')}}}"

ROUTE_FILES_READ = _select_records(
    "routes",
    f"""{_extract_strings("driver_id")}, {_extract_array("stops", _STOP)} AS stops,
        {_extract_number("total_distance_m", "BIGINT")} AS total_distance_m,
        {_extract_number("total_distance_km")} AS total_distance_km""",
)

UPLOAD_LANDING = f"""
    SELECT dataset, run_date, coalesce(sum(len(entries)) FILTER (is_usable), 0)::BIGINT AS record_count,
           count(upload_id) FILTER (is_usable IS NOT TRUE) AS rejected_files
    FROM (SELECT DISTINCT unnest(['orders', 'drivers', 'roads']) AS dataset, run_date FROM raw_uploads)
    LEFT JOIN (SELECT *, CASE WHEN dataset = 'roads' THEN document -> '$.elements' ELSE document END AS listed,
                      json_extract(listed, '$[*]') AS entries,
                      json_type(listed) = 'ARRAY'
                      AND len([e FOR e IN entries IF json_type(e) = 'OBJECT']) = len(entries) AS is_usable
               FROM {_DOCUMENTS}) USING (dataset, run_date)
    GROUP BY dataset, run_date"""
