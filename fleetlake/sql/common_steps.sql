-- Times are UTC wall-clock values throughout.

-- Every Bronze row with its parsed time and its route.
routed AS (
    SELECT *, CAST(data_ingestao AS DATE) AS data_particao,
        CASE
            WHEN id_veiculo IS NULL OR timestamp_posicao IS NULL OR latitude IS NULL OR longitude IS NULL
                THEN 'incomplete'
            WHEN isnan(latitude) OR isnan(longitude)
                OR latitude NOT BETWEEN -20.05 AND -19.75 OR longitude NOT BETWEEN -44.05 AND -43.85
                THEN 'off_grid'
            WHEN velocidade IS NULL THEN 'null_speed'
            WHEN isnan(velocidade) OR velocidade > 100 THEN 'speed_outlier'
            ELSE 'valid'
        END AS route
    FROM (
        SELECT id_veiculo,
            CASE WHEN regexp_full_match(b.timestamp_posicao, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                    AND b.timestamp_posicao >= '0001'
                THEN try_strptime(b.timestamp_posicao, '%Y-%m-%d %H:%M:%S') END AS timestamp_posicao,
            latitude, longitude, velocidade, direcao, id_linha, nome_linha,
            make_timestamp(epoch_us(b.data_ingestao)) AS data_ingestao,
            b.timestamp_posicao AS time_text
        FROM bronze_positions b
    )
),
clean AS (SELECT * EXCLUDE (time_text, data_particao, route) FROM routed WHERE route <> 'incomplete'),
valid AS (SELECT * EXCLUDE (time_text, data_particao, route) FROM routed WHERE route = 'valid'),
history AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(timestamp_posicao)) AS timestamp_posicao,
        make_timestamp(epoch_us(data_ingestao)) AS data_ingestao
    )
    FROM silver_history
),

-- The winning version of each key: among valid Bronze rows, in the history, and in both together.
latest_valid AS (
    SELECT DISTINCT ON (id_veiculo, timestamp_posicao) * FROM valid
    ORDER BY data_ingestao DESC NULLS LAST, latitude DESC, longitude DESC, velocidade DESC,
        direcao DESC NULLS LAST, id_linha DESC NULLS LAST, nome_linha DESC NULLS LAST
),
latest_history AS (
    SELECT DISTINCT ON (id_veiculo, timestamp_posicao) * FROM history
    ORDER BY data_ingestao DESC NULLS LAST, latitude DESC, longitude DESC, velocidade DESC,
        direcao DESC NULLS LAST, id_linha DESC NULLS LAST, nome_linha DESC NULLS LAST
),
merged AS (
    SELECT DISTINCT ON (id_veiculo, timestamp_posicao) *
    FROM (SELECT * FROM history UNION ALL SELECT * FROM valid)
    ORDER BY data_ingestao DESC NULLS LAST, latitude DESC, longitude DESC, velocidade DESC,
        direcao DESC NULLS LAST, id_linha DESC NULLS LAST, nome_linha DESC NULLS LAST
),

-- Every history row with its day, its zone and its speed in millionths of km/h.
readings AS (
    SELECT *, strftime(timestamp_posicao, '%Y-%m-%d') AS data_posicao,
        CAST(floor(latitude / 0.01::DOUBLE) AS BIGINT) AS cell_lat,
        CAST(floor(longitude / 0.01::DOUBLE) AS BIGINT) AS cell_lon,
        CAST(velocidade::DECIMAL(30, 6) * 1000000 AS BIGINT) AS millionths
    FROM history
),

-- The history's winning positions, each with the step from its vehicle's previous one.
track AS (
    SELECT *, strftime(timestamp_posicao, '%Y-%m-%d') AS data_posicao,
        CAST(floor(latitude / 0.01::DOUBLE) AS BIGINT) AS cell_lat,
        CAST(floor(longitude / 0.01::DOUBLE) AS BIGINT) AS cell_lon,
        date_diff('second', previous_at, timestamp_posicao) AS gap_s,
        2 * 6371000 * asin(sqrt(
            pow(sin(radians(latitude - previous_lat) / 2), 2)
            + cos(radians(previous_lat)) * cos(radians(latitude))
                * pow(sin(radians(longitude - previous_lon) / 2), 2)
        )) AS step_m
    FROM (
        SELECT *, lag(timestamp_posicao) OVER w AS previous_at, lag(id_linha) OVER w AS previous_line,
            lag(latitude) OVER w AS previous_lat, lag(longitude) OVER w AS previous_lon,
            lag(velocidade) OVER w AS previous_speed
        FROM latest_history
        WINDOW w AS (PARTITION BY id_veiculo ORDER BY timestamp_posicao)
    )
),

-- The winning positions that are within 150 m of a stop of their line, with the nearest.
at_stops AS (
    SELECT DISTINCT ON (id_veiculo, timestamp_posicao) id_veiculo, timestamp_posicao, id_linha, stop_id,
        2 * 6371000 * asin(sqrt(
            pow(sin(radians(p.latitude - s.latitude) / 2), 2)
            + cos(radians(s.latitude)) * cos(radians(p.latitude))
                * pow(sin(radians(p.longitude - s.longitude) / 2), 2)
        )) AS metres
    FROM latest_history p JOIN line_stops USING (id_linha) JOIN bus_stops s USING (stop_id)
    WHERE metres <= 150
    ORDER BY metres, stop_id
),

-- The timed calls, with their delay if they were observed.
calls AS (
    SELECT * REPLACE (make_timestamp(epoch_us(planned_at)) AS planned_at)
    FROM timetable WHERE planned_at IS NOT NULL
),
delays AS (
    SELECT * FROM calls LEFT JOIN (
        SELECT DISTINCT ON (call_id) call_id, date_diff('second', planned_at, timestamp_posicao) AS delay_s
        FROM calls JOIN bus_stops s USING (stop_id) JOIN history p USING (id_veiculo)
        WHERE abs(delay_s) <= 1800 AND 2 * 6371000 * asin(sqrt(
            pow(sin(radians(p.latitude - s.latitude) / 2), 2)
            + cos(radians(s.latitude)) * cos(radians(p.latitude))
                * pow(sin(radians(p.longitude - s.longitude) / 2), 2)
        )) <= 150
        ORDER BY abs(delay_s), delay_s
    ) USING (call_id)
),

-- Every request with whether its page is good, and the typed records of the good ones.
requests AS (
    SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
        coalesce(
            http_status < 400 AND json_type(doc, '$.result.records') = 'ARRAY'
                AND list_has_all(['OBJECT'], json_type(doc, '$.result.records[*]')),
            false
        ) AS good
    FROM (SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS doc FROM api_pages)
),
api_records AS (
    SELECT poll_id, page_id, page_offset, fetched_at, record, CAST(place - 1 AS INTEGER) AS record_index,
        texts[1] AS id_veiculo, texts[2] AS timestamp_posicao, numbers[1] AS latitude, numbers[2] AS longitude,
        numbers[3] AS velocidade, numbers[4] AS direcao, texts[3] AS id_linha, texts[4] AS nome_linha
    FROM (
        SELECT *,
            [
                CASE WHEN json_type(v) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN v ->> '$' END
                FOR v IN json_extract(record, ['id_veiculo', 'timestamp_posicao', 'id_linha', 'nome_linha'])
            ] AS texts,
            [
                CASE WHEN json_type(v) = 'DOUBLE' OR regexp_full_match(v ->> '$', '[+-]?\d+(\.\d+)?')
                    THEN CAST(v ->> '$' AS DOUBLE) END
                FOR v IN json_extract(record, ['latitude', 'longitude', 'velocidade', 'direcao'])
            ] AS numbers
        FROM (
            SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS place
            FROM (
                SELECT * EXCLUDE (doc), json_extract(doc, '$.result.records[*]') AS records
                FROM requests WHERE good
            )
        )
    )
)
