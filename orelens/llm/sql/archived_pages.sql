WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS in_hex,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
),
digests AS (
    -- Ten hexadecimal digits hold eight digits of base 32.
    SELECT *,
           [
               (('0x' || substr(in_hex, n // 8 * 10 + 1, 10))::BIGINT >> (35 - n % 8 * 5)) & 31
               FOR n IN range(32)
           ] AS digits
    FROM payloads
)
SELECT page_id,
       payload_bytes,
       array_to_string(
           [substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', digit + 1, 1) FOR digit IN digits], ''
       ) AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM digests
