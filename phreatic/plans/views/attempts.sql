-- Every call of the webhook once.
SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok FROM delivery_attempts
