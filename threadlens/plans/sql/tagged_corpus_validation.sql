SELECT sentence_id, split, CAST(len(tokens) AS INTEGER) AS n_tokens,
       CAST(len(tags) AS INTEGER) AS n_tags,
       len(tokens) = len(tags) AND len(list_filter(tags, lambda t: t IS NULL OR t = '')) = 0 AS valid
FROM tagged_sentences
