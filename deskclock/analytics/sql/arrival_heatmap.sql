SELECT
    instance, account_id,
    isodow(arrived)::INT AS local_weekday,
    hour(arrived)::INT AS local_hour,
    count(*) AS conversations,
    count(*) / sum(count(*)) OVER (PARTITION BY instance, account_id) AS share,
    sum(round(60 * queue_minutes)) / (60 * count(queue_minutes)) AS avg_queue_minutes,
    sum(round(60 * first_human_reply_time_minutes)) / (60 * count(first_human_reply_time_minutes))
        AS avg_first_human_reply_time_minutes
FROM local_arrivals
GROUP BY instance, account_id, local_weekday, local_hour
