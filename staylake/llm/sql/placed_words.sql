-- Each word of each document, with its place there.
SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM document_words
