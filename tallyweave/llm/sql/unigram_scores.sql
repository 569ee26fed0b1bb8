WITH RECURSIVE checksums(doc_id, bits, crc) AS (
    -- CRC-32 of the id's digits, bit by bit. 3988292384 is its reflected polynomial.
    SELECT doc_id, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT
        doc_id,
        bits + 1,
        xor(crc >> 1, 3988292384 * (xor(crc, ascii((doc_id::VARCHAR)[bits // 8 + 1]) >> bits % 8) & 1))
    FROM checksums
    WHERE bits < 8 * length(doc_id::VARCHAR)
),
tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), '')) AS token
    FROM documents JOIN checksums USING (doc_id)
    WHERE bits = 8 * length(doc_id::VARCHAR)
),
counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
