-- Per file of a table `charges`: what is added to a line_no to give its place among the new ids.
SELECT file_name,
       (sum(max(line_no) - min(line_no) + 1) OVER (ORDER BY file_name) - max(line_no))::BIGINT
           AS id_offset
FROM charges
GROUP BY file_name
