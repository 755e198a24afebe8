, u AS (
  SELECT source_file, unnest(['period','department','course_code','course_name','url','filename','title','owner','filetype',
     'classification','status','ml_prediction','manual_classification','scope','remarks','isbn','doi','publisher',
     'infringement','author','language']) AS column_name,
     unnest([period,department,course_code,course_name,url,filename,title,owner,filetype,classification,status,ml_prediction,
     manual_classification,scope,remarks,isbn,doi,publisher,infringement,author,language]) AS v
  FROM export_rows WHERE source_file LIKE '%.csv'
)
SELECT source_file, column_name, count(*) AS nulled_cells FROM u WHERE v IN ('-', '', 'NA', 'None') GROUP BY ALL
