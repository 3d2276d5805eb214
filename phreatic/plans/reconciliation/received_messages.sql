SELECT *, CASE WHEN topic = 'site/campo/leituras' THEN topic ELSE 'site/campo/fotos/#' END AS subscription
FROM messages
WHERE topic IN ('site/campo/leituras', 'site/campo/fotos') OR starts_with(topic, 'site/campo/fotos/')
