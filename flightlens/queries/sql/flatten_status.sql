WITH answers AS (
    SELECT DISTINCT ON (poll_id) *, TRY_CAST(payload AS JSON) -> '$[0]' AS answer,
        lower(trim(movement, e' \t\r\n')) IN ('dep', 'departure') AS departs
    FROM status_polls
), timed AS (
    SELECT *,
        parse_utc(answer ->> '$.departure.revisedTime.utc') AS etd_utc,
        parse_utc(answer ->> '$.departure.actualTime.utc') AS atd_utc,
        parse_utc(answer ->> '$.arrival.revisedTime.utc') AS eta_utc,
        parse_utc(answer ->> '$.arrival.actualTime.utc') AS ata_utc,
        parse_utc(answer ->> '$.departure.scheduledTime.utc') AS std_utc,
        parse_utc(answer ->> '$.arrival.scheduledTime.utc') AS sta_utc
    FROM answers
)
SELECT poll_id, number_raw, flight_date, coalesce(answer ->> 'status', 'Unknown') AS op_status,
    etd_utc, atd_utc, eta_utc, ata_utc,
    round_even(CASE WHEN departs
        THEN date_diff('microsecond', std_utc, coalesce(atd_utc, etd_utc))
        ELSE date_diff('microsecond', sta_utc, coalesce(ata_utc, eta_utc)) END / 6e6, 0) / 10 + 0e0
        AS confirmed_delay_min,
    make_timestamp(epoch_us(fetched_at)) AS fetched_at
FROM timed
