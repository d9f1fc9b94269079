WITH {{similar_sources}}
SELECT * FROM similar_sources
