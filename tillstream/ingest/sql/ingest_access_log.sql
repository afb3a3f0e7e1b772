-- uses: logged_requests
SELECT * FROM logged_requests
