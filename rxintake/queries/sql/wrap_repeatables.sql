WITH lists AS (
    SELECT
        messageid,
        dispensationguid,
        [
            CASE WHEN id IS NOT NULL
                THEN concat_ws('|', '_VALUE=' || id._VALUE, '_scheme=' || id._scheme)
            END
            FOR id IN hcparty.id
        ] AS hcparty_id,
        hcparty.type AS hcparty_type,
        CASE WHEN hcparty.name IS NOT NULL THEN ['name=' || hcparty.name] END AS hcparty_name,
        CASE WHEN hcparty.address IS NOT NULL THEN [
            concat_ws(
                '|',
                'city=' || hcparty.address.city,
                'street=' || hcparty.address.street,
                'zip=' || hcparty.address.zip
            )
        ] END AS hcparty_address,
        CASE WHEN hcparty.telecom IS NOT NULL THEN [
            concat_ws('|', '_VALUE=' || hcparty.telecom._VALUE, '_kind=' || hcparty.telecom._kind)
        ] END AS hcparty_telecom
    FROM staged_rx
),
by_path AS (
    UNPIVOT lists ON COLUMNS('hcparty_.*') INTO NAME path VALUE contents
)
SELECT
    messageid,
    dispensationguid,
    path,
    generate_subscripts(contents, 1)::INTEGER AS position,
    unnest(contents) AS content
FROM by_path
