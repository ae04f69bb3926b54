-- Each distinct landed (file name, landing time, content).
SELECT DISTINCT file_name, landed_at, content FROM offer_files
