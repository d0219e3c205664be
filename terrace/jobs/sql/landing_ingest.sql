-- Uses: landed_records AS raw, documents
SELECT file_path, line_no, feed, store_id, src FROM documents WHERE doc IS NOT NULL
