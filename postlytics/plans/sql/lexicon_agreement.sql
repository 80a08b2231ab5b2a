WITH words AS (
    SELECT unnest(['negative', 'neutral', 'positive']) AS word
), labels AS (
    SELECT tweet_id AS id, first(label ORDER BY votes DESC, label) AS label
    FROM (SELECT tweet_id, label, count(*) AS votes FROM tweet_ratings GROUP BY ALL)
    WHERE label IN (FROM words)
    GROUP BY id
), tones AS (
    SELECT id, ['negative', 'neutral', 'positive'][sign(min(sentiment)) + 2] AS tone
    FROM {{scored_tweets}}
    GROUP BY id
), cells AS (
    SELECT label, tone, count(id) AS posts
    FROM (SELECT a.word AS label, b.word AS tone FROM words a, words b)
    LEFT JOIN (FROM labels JOIN tones USING (id)) USING (label, tone)
    GROUP BY label, tone
), margins AS (
    SELECT *, sum(posts) OVER (PARTITION BY label) AS labelled, sum(posts) OVER (PARTITION BY tone) AS toned,
        nullif(sum(posts) OVER (), 0) AS total
    FROM cells
), agreement AS (
    SELECT sum(posts) / max(total) AS p, sum(labelled * toned) / max(total * total) AS e
    FROM margins
    WHERE label = tone
)
SELECT label, tone, posts, posts / nullif(labelled, 0) AS share, (p - e) / nullif(1 - e, 0) AS kappa
FROM margins, agreement
