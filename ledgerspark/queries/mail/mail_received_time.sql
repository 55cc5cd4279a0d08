WITH stamps AS (
    SELECT DISTINCT message_id, regexp_extract(
        list_filter(payload.headers, lambda header: header.name = 'Received')[1].value,
        '\b(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d{1,2} [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d) -(\d\d)(\d\d) \(\w{3}\)',
        ['clock', 'hours', 'minutes']) AS stamp
    FROM mail_messages
)
SELECT message_id,
       try_strptime(stamp.clock, '%d %b %Y %H:%M:%S')
           + to_minutes(60 * try_cast(stamp.hours AS INT) + try_cast(stamp.minutes AS INT)) AS received_at,
       epoch(received_at)::BIGINT AS received_epoch
FROM stamps
