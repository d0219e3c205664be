-- Each raw order as it was sent and, where that differs, once more without its stray characters.
-- Before those are removed, the commas that must stay are hidden as control characters.
SELECT raw_id, loaded_at, unnest([src, repaired]) AS src, unnest([false, true]) AS replayed
FROM (
    SELECT *, nullif(
        replace(regexp_replace(guarded, '^\x{FEFF}|,([ \t\r\n]*[\]}])', '\1', 'g'), chr(1), ','), src) AS repaired
    FROM (
        SELECT *, array_to_string([
            if(token[1] IN ('"', '[', '{'), replace(token, ',', chr(1)), token)
            FOR token IN regexp_extract_all(src, '(?s)"(?:[^"\\]|\\.)*"?|[\[{][ \t\r\n]*,?|[^"\[{]+')
        ], '') AS guarded
        FROM raw_orders))
