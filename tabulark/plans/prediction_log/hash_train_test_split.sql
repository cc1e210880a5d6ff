-- Stable md5 bucket of row_no and the train/test side it puts the row on.
SELECT *, CAST(CAST(('0x' || substr(md5('42:' || CAST(row_no AS VARCHAR)), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(row_no AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM scored_rows
