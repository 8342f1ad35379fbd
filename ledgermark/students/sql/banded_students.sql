SELECT *,
       if(hours_studied BETWEEN 1 AND 15,
          ['1-5 hours', '6-10 hours', '11-15 hours'][(hours_studied::BIGINT + 4) // 5],
          '16+ hours') AS hours_studied_range
FROM exam_records
