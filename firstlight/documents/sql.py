"""DuckDB reference SQL that tests use to verify the contents of the document store."""

LATEST_DOCUMENTS = """
    SELECT index_name, doc_id, ip, http_method, put_id FROM doc_puts WHERE doc_id <> ''
    QUALIFY row_number() OVER (PARTITION BY index_name, doc_id ORDER BY put_id DESC) = 1
"""
