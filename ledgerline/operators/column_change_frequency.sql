, p AS (
  SELECT *, lag(struct_pack(period, department, course_code, course_name, url, filename, title, owner, filetype, classification, status,
    ml_prediction, manual_classification, last_change, scope, remarks, count__students, pages, pages_x_students, picturecount, reliability,
    isbn, doi, publisher, year_of_publication, infringement, author, language, uploaded_on, last_seen_in_lms, estimated_cost, faculty))
    OVER (PARTITION BY material_id ORDER BY batch_no) AS pr
  FROM clean
), u AS (
  SELECT material_id, unnest([
    CASE WHEN pr.period IS DISTINCT FROM period THEN 'period' END, CASE WHEN pr.department IS DISTINCT FROM department THEN 'department' END,
    CASE WHEN pr.course_code IS DISTINCT FROM course_code THEN 'course_code' END, CASE WHEN pr.course_name IS DISTINCT FROM course_name THEN 'course_name' END,
    CASE WHEN pr.url IS DISTINCT FROM url THEN 'url' END, CASE WHEN pr.filename IS DISTINCT FROM filename THEN 'filename' END,
    CASE WHEN pr.title IS DISTINCT FROM title THEN 'title' END, CASE WHEN pr.owner IS DISTINCT FROM owner THEN 'owner' END,
    CASE WHEN pr.filetype IS DISTINCT FROM filetype THEN 'filetype' END, CASE WHEN pr.classification IS DISTINCT FROM classification THEN 'classification' END,
    CASE WHEN pr.status IS DISTINCT FROM status THEN 'status' END, CASE WHEN pr.ml_prediction IS DISTINCT FROM ml_prediction THEN 'ml_prediction' END,
    CASE WHEN pr.manual_classification IS DISTINCT FROM manual_classification THEN 'manual_classification' END,
    CASE WHEN pr.last_change IS DISTINCT FROM last_change THEN 'last_change' END, CASE WHEN pr.scope IS DISTINCT FROM scope THEN 'scope' END,
    CASE WHEN pr.remarks IS DISTINCT FROM remarks THEN 'remarks' END, CASE WHEN pr.count__students IS DISTINCT FROM count__students THEN 'count__students' END,
    CASE WHEN pr.pages IS DISTINCT FROM pages THEN 'pages' END, CASE WHEN pr.pages_x_students IS DISTINCT FROM pages_x_students THEN 'pages_x_students' END,
    CASE WHEN pr.picturecount IS DISTINCT FROM picturecount THEN 'picturecount' END, CASE WHEN pr.reliability IS DISTINCT FROM reliability THEN 'reliability' END,
    CASE WHEN pr.isbn IS DISTINCT FROM isbn THEN 'isbn' END, CASE WHEN pr.doi IS DISTINCT FROM doi THEN 'doi' END,
    CASE WHEN pr.publisher IS DISTINCT FROM publisher THEN 'publisher' END,
    CASE WHEN pr.year_of_publication IS DISTINCT FROM year_of_publication THEN 'year_of_publication' END,
    CASE WHEN pr.infringement IS DISTINCT FROM infringement THEN 'infringement' END, CASE WHEN pr.author IS DISTINCT FROM author THEN 'author' END,
    CASE WHEN pr.language IS DISTINCT FROM language THEN 'language' END, CASE WHEN pr.uploaded_on IS DISTINCT FROM uploaded_on THEN 'uploaded_on' END,
    CASE WHEN pr.last_seen_in_lms IS DISTINCT FROM last_seen_in_lms THEN 'last_seen_in_lms' END,
    CASE WHEN pr.estimated_cost IS DISTINCT FROM estimated_cost THEN 'estimated_cost' END, CASE WHEN pr.faculty IS DISTINCT FROM faculty THEN 'faculty' END
  ]) AS column_name
  FROM p WHERE pr IS NOT NULL
)
SELECT column_name, count(*) AS changes, count(DISTINCT material_id) AS items FROM u WHERE column_name IS NOT NULL GROUP BY column_name
