-- distinct allowed campus names
SELECT DISTINCT campus FROM valid_campuses WHERE campus IS NOT NULL
