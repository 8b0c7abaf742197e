"""Text preparation for language-model training: filtering, deduplication, search, tokenising, packing and formatting.

Document operators read `doc_id` and `text`. All other columns are ignored or passed through unchanged, regardless of
their names. Empty input produces empty output. Each id should identify one text, but duplicate and null ids are allowed:

- Decontamination and both kinds of deduplication key documents by id. Dropping a document drops every row with its
  id. When spans are removed, each text is trimmed using only its own matches. Rows with a null id are excluded from
  matching and pass through these filters unchanged.
- All other operators treat each row as a separate document, regardless of its id.

`queries` applies each operator to the tables in a data folder.
"""
