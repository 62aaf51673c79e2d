SELECT * FROM (
    SELECT list_id, shares,
           translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS ticker
    FROM watchlists
)
WHERE ticker <> ''
