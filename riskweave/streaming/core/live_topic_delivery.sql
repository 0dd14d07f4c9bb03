SELECT 'birth_years' AS job, 'FolderSink' AS sink, count(*) AS delivered FROM profiles
UNION ALL SELECT 'risk_scores', 'FolderSink', count(*) FROM risk_values
UNION ALL SELECT 'publish', 'FolderSink', count(*) FROM pairs
