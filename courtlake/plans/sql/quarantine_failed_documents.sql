-- uses: failed_documents
-- The failure table after all documents were validated.
SELECT * FROM failed_documents
