-- uses: newest_outcomes
SELECT * FROM newest_outcomes
