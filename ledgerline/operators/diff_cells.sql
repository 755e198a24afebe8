, a AS (SELECT * FROM clean WHERE batch_no = n_batches - 1),
b AS (SELECT * FROM clean WHERE batch_no = n_batches),
u AS (
  SELECT a.material_id, unnest([
    {'c': 'period', 'o': a.period, 'n': b.period},
    {'c': 'department', 'o': a.department, 'n': b.department},
    {'c': 'course_code', 'o': a.course_code, 'n': b.course_code},
    {'c': 'course_name', 'o': a.course_name, 'n': b.course_name},
    {'c': 'url', 'o': a.url, 'n': b.url},
    {'c': 'filename', 'o': a.filename, 'n': b.filename},
    {'c': 'title', 'o': a.title, 'n': b.title},
    {'c': 'owner', 'o': a.owner, 'n': b.owner},
    {'c': 'filetype', 'o': a.filetype, 'n': b.filetype},
    {'c': 'classification', 'o': a.classification, 'n': b.classification},
    {'c': 'status', 'o': a.status, 'n': b.status},
    {'c': 'ml_prediction', 'o': a.ml_prediction, 'n': b.ml_prediction},
    {'c': 'manual_classification', 'o': a.manual_classification, 'n': b.manual_classification},
    {'c': 'last_change', 'o': strftime(a.last_change, '%Y-%m-%d'), 'n': strftime(b.last_change, '%Y-%m-%d')},
    {'c': 'scope', 'o': a.scope, 'n': b.scope},
    {'c': 'remarks', 'o': a.remarks, 'n': b.remarks},
    {'c': 'count__students', 'o': CAST(a.count__students AS VARCHAR), 'n': CAST(b.count__students AS VARCHAR)},
    {'c': 'pages', 'o': CAST(a.pages AS VARCHAR), 'n': CAST(b.pages AS VARCHAR)},
    {'c': 'pages_x_students', 'o': CAST(a.pages_x_students AS VARCHAR), 'n': CAST(b.pages_x_students AS VARCHAR)},
    {'c': 'picturecount', 'o': CAST(a.picturecount AS VARCHAR), 'n': CAST(b.picturecount AS VARCHAR)},
    {'c': 'reliability', 'o': CAST(a.reliability AS VARCHAR), 'n': CAST(b.reliability AS VARCHAR)},
    {'c': 'isbn', 'o': a.isbn, 'n': b.isbn},
    {'c': 'doi', 'o': a.doi, 'n': b.doi},
    {'c': 'publisher', 'o': a.publisher, 'n': b.publisher},
    {'c': 'year_of_publication', 'o': CAST(a.year_of_publication AS VARCHAR), 'n': CAST(b.year_of_publication AS VARCHAR)},
    {'c': 'infringement', 'o': a.infringement, 'n': b.infringement},
    {'c': 'author', 'o': a.author, 'n': b.author},
    {'c': 'language', 'o': a.language, 'n': b.language},
    {'c': 'uploaded_on', 'o': strftime(a.uploaded_on, '%Y-%m-%d'), 'n': strftime(b.uploaded_on, '%Y-%m-%d')},
    {'c': 'last_seen_in_lms', 'o': strftime(a.last_seen_in_lms, '%Y-%m-%d %H:%M:%S'), 'n': strftime(b.last_seen_in_lms, '%Y-%m-%d %H:%M:%S')},
    {'c': 'estimated_cost', 'o': CAST(a.estimated_cost AS VARCHAR), 'n': CAST(b.estimated_cost AS VARCHAR)},
    {'c': 'faculty', 'o': a.faculty, 'n': b.faculty}
  ]) AS x
  FROM a JOIN b USING (material_id)
)
SELECT material_id, x.c AS column_name, x.o AS old_value, x.n AS new_value FROM u WHERE x.o IS DISTINCT FROM x.n
