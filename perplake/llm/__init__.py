"""Jobs that turn a raw text corpus into training data for language models.

They operate on *documents*: rows with `doc_id`, `text` and any other columns. Unless a job documents otherwise:

- null text is treated as an empty string;
- texts are never truncated, so task memory scales with the longest text: allow 50 times its size;
- a null `doc_id` sorts last, and ties on `doc_id` are broken by a hash of the text;
- duplicate rows (same id and text) each get the result that a single such row would get;
- empty input produces empty output;
- a column added by a job overwrites any input column of the same name, and other columns pass through unchanged.
"""
