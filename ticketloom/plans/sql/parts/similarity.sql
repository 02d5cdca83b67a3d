round(list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]), 12)
