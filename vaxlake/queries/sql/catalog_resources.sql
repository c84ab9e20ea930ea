-- uses: listed_resources
SELECT * FROM listed_resources
