SELECT email, birthDay FROM profiles
