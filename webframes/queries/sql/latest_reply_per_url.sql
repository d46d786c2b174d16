SELECT url, arg_max(reply_id, (requested_at, reply_id)) AS reply_id,
       max(requested_at) AS requested_at,
       arg_max_null(status, (requested_at, reply_id)) AS status,
       count(*) AS replies
FROM http_replies GROUP BY url
