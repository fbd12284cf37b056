-- Delimited record of each request text line: quoted when it holds the separator, a quote, CR or LF, or is empty.
SELECT evento_id, seq_detalhe,
       CAST(evento_id AS VARCHAR) || '§' || CAST(seq_detalhe AS VARCHAR) || '§' ||
       CASE WHEN descricao IS NULL THEN ''
            WHEN descricao = '' OR contains(descricao, '§') OR contains(descricao, '"')
                 OR contains(descricao, chr(13)) OR contains(descricao, chr(10))
            THEN '"' || replace(descricao, '"', '""') || '"'
            ELSE descricao END AS record
FROM event_line
