-- Stored bronze in the shape of documents.
SELECT season_code, game_code, api, raw_json AS body FROM raw_documents
