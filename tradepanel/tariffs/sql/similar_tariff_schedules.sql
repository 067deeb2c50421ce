-- uses: schedule_similarities
SELECT * FROM schedule_similarities WHERE similarity >= 0.8
