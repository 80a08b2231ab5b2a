WITH typed AS (
    SELECT id, created_at, pos::INTEGER AS pos, regexp_extract(text[pos + 2:], '^\w+') AS typed
    FROM (SELECT id, created_at, text, unnest(range(length(text))) AS pos FROM tweets WHERE text LIKE '%@%')
    WHERE text[pos + 1] = '@' AND regexp_matches(text[pos + 2], '\w') AND NOT regexp_matches(text[pos], '\w')
), sightings AS (
    SELECT DISTINCT *, translate(handle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (
        SELECT created_at AS seen_at, screen_name AS handle, user_id AS account_id FROM tweets
        UNION ALL
        SELECT created_at, mention.screen_name, mention.id
        FROM (SELECT created_at, unnest(entities.user_mentions) AS mention FROM tweets)
    )
    WHERE handle IS NOT NULL AND account_id IS NOT NULL
), owners AS (
    SELECT folded, seen_at, min(account_id) AS owner FROM sightings GROUP BY ALL
), first_owners AS (
    SELECT folded, arg_min(owner, seen_at) AS first_owner FROM owners GROUP BY folded
), current_handles AS (
    SELECT account_id, first(handle ORDER BY seen_at DESC, handle) AS current_handle
    FROM sightings
    GROUP BY account_id
)
SELECT id, pos, typed, account_id, current_handle
FROM typed
ASOF LEFT JOIN owners ON owners.folded = lower(typed) AND seen_at <= created_at
LEFT JOIN first_owners ON first_owners.folded = lower(typed)
LEFT JOIN current_handles ON account_id = coalesce(owner, first_owner)
